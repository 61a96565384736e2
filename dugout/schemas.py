"""Explicit schemas and column groups of the game-log tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Batting statistics b01..b14, in order: atBats, hits, doubles, triples, homeRuns, rbi,
# baseOnBalls, strikeOuts, leftOnBase, stolenBases, avg, obp, slg, ops.
BATTING_FIELDS = [
    "atBats", "hits", "doubles", "triples", "homeRuns", "rbi", "baseOnBalls",
    "strikeOuts", "leftOnBase", "stolenBases", "avg", "obp", "slg", "ops",
]
# Pitching statistics s01_p..s16_p, in order: inningsPitched, hits, earnedRuns,
# baseOnBalls, strikeOuts, homeRuns, pitchesThrown, strikes, era, whip, battersFaced,
# outs, hitBatsmen, wildPitches, balks, groundOuts.
PITCHING_FIELDS = [
    "inningsPitched", "hits", "earnedRuns", "baseOnBalls", "strikeOuts", "homeRuns",
    "pitchesThrown", "strikes", "era", "whip", "battersFaced", "outs", "hitBatsmen",
    "wildPitches", "balks", "groundOuts",
]

BATTING = [f"b{i:02d}" for i in range(1, len(BATTING_FIELDS) + 1)]
PITCHING = [f"s{i:02d}_p" for i in range(1, len(PITCHING_FIELDS) + 1)]

# Rolling inputs of the two models: the result column first, then the statistics.
ATTACK_STATS = ["runs"] + BATTING
DEFEND_STATS = ["runs_p"] + PITCHING
# Feature names as stored: the rolled result gets suffix _x, the next game's result _y.
ATTACK_FEATURES = ["runs_x"] + BATTING
DEFEND_FEATURES = ["runs_p_x"] + PITCHING
ATTACK_LABEL = "runs_y"
DEFEND_LABEL = "runs_p_y"

# Layer widths of the runs regressors.
LAYERS = [512, 256, 128, 64, 32, 1]

ID_COLUMNS = ["team", "game_id", "game_date", "spID"]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()), "array<int>": T.ArrayType(T.IntegerType()),
    "array<double>": T.ArrayType(T.DoubleType()),
}


def _fields(spec: str) -> T.StructType:
    """Schema from ``"name type, name type"`` text (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEDULE = _fields(
    "game_id bigint, game_date date, game_datetime timestamp, home_name string, away_name string, "
    "game_type string, status string, game_num int, doubleheader string, venue_name string, "
    "home_score bigint, away_score bigint, pulled_at timestamp"
)
BOXSCORE_RAW = _fields("game_id bigint, home_name string, fetched_at timestamp, payload string")
BOX_SCORE = _fields(
    "team string, game_id bigint, game_date date, spID bigint, runs bigint, runs_p bigint, "
    + ", ".join(f"{c} double" for c in BATTING + PITCHING)
    + ", loaded_at timestamp"
)
ATTACK_STORE = _fields(
    "team string, game_id bigint, game_date date, spID bigint, runs_x double, runs_y bigint, "
    + ", ".join(f"{c} double" for c in BATTING)
)
DEFEND_STORE = _fields(
    "team string, game_id bigint, game_date date, spID bigint, runs_p_x double, runs_p_y bigint, "
    + ", ".join(f"{c} double" for c in PITCHING)
)
MODELS = _fields(
    "model_name string, file_id string, inserted_time timestamp_ntz, features array<string>, "
    "layers array<int>, weights array<double>, mins array<double>, maxs array<double>"
)
PROBABLE_STARTERS = _fields("game_id bigint, side string, spID bigint, announced_at timestamp")
EVENTS = _fields("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string")

TABLES = {
    "schedule": SCHEDULE,
    "boxscore_raw": BOXSCORE_RAW,
    "box_score": BOX_SCORE,
    "attack_store": ATTACK_STORE,
    "defend_store": DEFEND_STORE,
    "probable_starters": PROBABLE_STARTERS,
    "models": MODELS,
    "events": EVENTS,
}
