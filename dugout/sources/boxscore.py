"""Landed box score documents: parsing, validation, landing and flattening.

Documents are JSON text of up to tens of kilobytes. ``from_json`` is given only the
fields the jobs use, so the parser skips the rest (players, notes, box info) without
building them. Every statistic is read as text first, then converted with
:func:`dugout.functions.to_number`, because feeds send counts as numbers and rates as
text such as ``'.250'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.functions import parse_date, to_number, to_whole, text_key
from dugout.session import fresh_path
from dugout.sources.store import seed_store
from dugout.sources.tables import earliest_per_key, latest_per_key, latest_schedule

S = T.StringType()


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


TEAM_INFO = T.StructType([
    T.StructField("id", S), T.StructField("abbreviation", S),
    T.StructField("teamName", S), T.StructField("shortName", S),
])
SIDE = T.StructType([
    T.StructField("teamStats", T.StructType([
        T.StructField("batting", _strings(["runs"] + schemas.BATTING_FIELDS)),
        T.StructField("pitching", _strings(["runs"] + schemas.PITCHING_FIELDS)),
    ])),
    T.StructField("pitchers", T.ArrayType(S)),
])
PAYLOAD = T.StructType([
    T.StructField("game_id", S),
    T.StructField("gameDate", S),
    T.StructField("gameId", S),
    T.StructField("teamInfo", T.StructType([T.StructField("home", TEAM_INFO), T.StructField("away", TEAM_INFO)])),
    T.StructField("home", SIDE),
    T.StructField("away", SIDE),
])

# Players are kept as text, one JSON object each, so that a broken entry spoils no other.
SIDE_PLAYERS = T.StructType([
    T.StructField("teamStats", _strings(["batting"])),
    T.StructField("pitchers", T.ArrayType(S)),
    T.StructField("battingOrder", T.ArrayType(S)),
    T.StructField("players", T.MapType(S, S)),
])
PLAYERS_PAYLOAD = T.StructType([
    *[f for f in PAYLOAD.fields if f.name in ("gameDate", "teamInfo")],
    T.StructField("home", SIDE_PLAYERS),
    T.StructField("away", SIDE_PLAYERS),
])
# Column of the player log: field of the document.
PLAYER_BATTING = {"at_bats": "atBats", "hits": "hits", "runs": "runs", "walks": "baseOnBalls", "strikeouts": "strikeOuts"}
PLAYER_PITCHING = {"outs": "outs", "hits_allowed": "hits", "earned_runs": "earnedRuns", "strikeouts_pitched": "strikeOuts",
                   "pitches": "numberOfPitches"}
PLAYER = T.StructType([
    T.StructField("position", S),
    T.StructField("stats", T.StructType([
        T.StructField("batting", _strings(PLAYER_BATTING.values())),
        T.StructField("pitching", _strings(PLAYER_PITCHING.values())),
    ])),
])

SIDES = ("home", "away")
FRAME = ("document", "end of the document")


def spread(raw: DataFrame) -> DataFrame:
    """Spread documents over the cluster before parsing when the scan yields fewer
    partitions than there are cores (a few large files or row groups): JSON parsing is
    CPU-bound, so it is worth one shuffle of the text. Many input files need none."""
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def parsed(raw: DataFrame, fields: T.StructType = PAYLOAD) -> DataFrame:
    """Add ``doc`` (the parsed ``fields``) and ``is_object`` (payload is one whole JSON
    object and nothing else). Each document is parsed once.

    Spark's JSON functions stop where the first value ends. So the payload is checked as a
    member of an object that goes on after it: truncated text, a second document or any
    other text behind the first would break that object.
    """
    if not raw.isStreaming:
        raw = spread(raw)
    begins = F.col("payload").rlike(r"^\s*\{")
    framed = F.when(begins, F.concat(F.lit(f'{{"{FRAME[0]}":'), "payload", F.lit(f',"{FRAME[1]}":0}}')))
    # Produced by a generator so that filters on ``doc`` stay above it: pushed below a
    # plain projection, each filter would parse the document again.
    parse = F.struct(
        F.from_json("payload", fields).alias("doc"),
        F.coalesce(F.json_object_keys(framed) == F.array(*map(F.lit, FRAME)), F.lit(False)).alias("is_object"),
    )
    return raw.select("*", F.inline(F.array(parse)))


def has_team_info(doc: str = "doc") -> Column:
    return F.col("is_object") & F.col(f"{doc}.teamInfo").isNotNull()


def has_box(doc: str = "doc") -> Column:
    return F.col("is_object") & F.col(f"{doc}.home.teamStats").isNotNull() & F.col(f"{doc}.away.teamStats").isNotNull()


def distinct_fetches(rows: DataFrame, *more: str) -> DataFrame:
    """One row per (game_id, fetched_at): rows sharing both are copies. Applied to what was
    read from the documents, so that whole documents are not shuffled."""
    return rows.dropDuplicates(["game_id", "fetched_at", *more])


# ---------------------------------------------------------------------------
# Validation


CODE = r"^[A-Z]{3}$"


def rejection_reason() -> Column:
    """First failed rule of a parsed row, or NULL when it passes them all."""
    payload = F.coalesce(F.col("payload"), F.lit(""))
    home_code, away_code = F.col("doc.teamInfo.home.abbreviation"), F.col("doc.teamInfo.away.abbreviation")
    return (
        F.when(payload.rlike(r"^\s*$"), "empty")
        .when(~F.col("is_object"), "not_json")
        .when(home_code.isNull() | away_code.isNull(), "no_team_info")
        .when(~home_code.rlike(CODE) | ~away_code.rlike(CODE), "bad_code")
        .when(~to_whole(F.col("doc.game_id")).eqNullSafe(F.col("game_id")), "id_mismatch")
        .when(F.col("doc.home.teamStats").isNull() | F.col("doc.away.teamStats").isNull(), "no_box")
    )


def payload_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected documents with the first rule they fail: empty, not_json, no_team_info,
    bad_code, id_mismatch or no_box."""
    return rejected(checked(raw))


def checked(raw: DataFrame) -> DataFrame:
    """``game_id``, ``fetched_at``, the ``reason`` for which a fetch is rejected (or NULL), the
    parsed ``doc`` and whether it is ``complete``: has the box score of both sides."""
    return parsed(raw.select("game_id", "fetched_at", "payload")).select(
        "game_id", "fetched_at", rejection_reason().alias("reason"), has_box().alias("complete"), "doc")


def rejected(docs: DataFrame) -> DataFrame:
    """The rejected fetches among :func:`checked` ones."""
    return distinct_fetches(docs.where(F.col("reason").isNotNull()).select("game_id", "fetched_at", "reason"))


# ---------------------------------------------------------------------------
# Field extraction


def extract_teams(raw: DataFrame) -> DataFrame:
    """Both team codes (as stored) and ids from each document's team info."""
    p = parsed(raw).where(has_team_info())
    return distinct_fetches(p.select(
        "game_id", "fetched_at",
        F.col("doc.teamInfo.home.abbreviation").alias("home_code"),
        F.col("doc.teamInfo.away.abbreviation").alias("away_code"),
        to_whole(F.col("doc.teamInfo.home.id")).alias("home_team_id"),
        to_whole(F.col("doc.teamInfo.away.id")).alias("away_team_id"),
    ))


def parse_game_date(raw: DataFrame) -> DataFrame:
    """Game dates held as text: ``gameDate`` as yyyy-MM-dd and the first ten characters
    of the ``gameId`` slug as yyyy/MM/dd."""
    p = parsed(raw).where(F.col("is_object"))
    return distinct_fetches(p.select(
        "game_id", "fetched_at",
        parse_date(F.col("doc.gameDate"), "yyyy-MM-dd").alias("game_date"),
        parse_date(F.substring(F.col("doc.gameId"), 1, 10), "yyyy/MM/dd").alias("slug_date"),
    ))


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Rate statistics held as text, per side, read as numbers."""
    p = parsed(raw).where(F.col("is_object"))
    rows = []
    for side in SIDES:
        stats = f"doc.{side}.teamStats"
        row = F.struct(
            F.lit(side).alias("side"),
            *[to_number(F.col(f"{stats}.batting.{k}")).alias(k) for k in ("avg", "obp", "slg", "ops")],
            to_number(F.col(f"{stats}.pitching.era")).alias("era"),
            to_number(F.col(f"{stats}.pitching.whip")).alias("whip"),
            to_number(F.col(f"{stats}.pitching.inningsPitched")).alias("innings"),
        )
        rows.append(F.when(F.col(stats).isNotNull(), row))
    return distinct_fetches(p.select("game_id", "fetched_at", F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull()))), "side")


def fetch_first_last(raw: DataFrame) -> DataFrame:
    """Per game: number of fetches and the first and last fetch with its home name."""
    return raw.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("home_name", "fetched_at").alias("first_home_name"),
        F.max_by("home_name", "fetched_at").alias("last_home_name"),
    )


def game_codes(raw: DataFrame) -> DataFrame:
    """Team codes of each game from its earliest document that has team info."""
    p = parsed(raw.select("game_id", "fetched_at", "payload")).where(has_team_info())
    first = earliest_per_key(p, ["game_id"], ["fetched_at"])
    return first.select(
        "game_id",
        F.col("doc.teamInfo.home.abbreviation").alias("home"),
        F.col("doc.teamInfo.away.abbreviation").alias("away"),
    )


# ---------------------------------------------------------------------------
# Landing and flattening


LANDED_COLUMNS = ["game_id", "home_name", "fetched_at", "payload"]


def landable(raw: DataFrame) -> DataFrame:
    """Documents that may be landed: whole JSON objects holding team info."""
    return parsed(raw).where(has_team_info()).select(*LANDED_COLUMNS)


def unlandable(raw: DataFrame) -> DataFrame:
    """The fetches that :func:`landable` leaves out, with the reason."""
    p = parsed(raw).where(~has_team_info())
    return distinct_fetches(p.select("game_id", "fetched_at", rejection_reason().alias("reason")))


def games_in_range(schedule: DataFrame, start: Column, end: Column) -> DataFrame:
    latest = latest_schedule(schedule.select("game_id", "game_date", "pulled_at"))
    return latest.where(F.col("game_date").between(start, end)).select("game_id")


def fetched_in_range(schedule: DataFrame, raw: DataFrame, start: Column, end: Column) -> DataFrame:
    """The rows of ``raw`` for games scheduled in ``[start, end]``.

    The ids are written first. Spark then knows how few they are and sends them to the
    documents; planned from the schedule's size, the join would shuffle every document.
    """
    games = seed_store(raw.sparkSession, games_in_range(schedule, start, end), fresh_path(raw.sparkSession, "games_in_range"))
    return raw.join(games, "game_id", "left_semi")


def ingest_batch(fetched: DataFrame) -> DataFrame:
    """The first landable document of each game, home name trimmed."""
    first = earliest_per_key(landable(fetched), ["game_id"], ["fetched_at"])
    return first.select("game_id", text_key("home_name").alias("home_name"), "fetched_at", "payload")


def code(side: str) -> Column:
    """A side's team code as the flat log keys it: trimmed and upper-cased."""
    return F.upper(text_key(F.col(f"doc.teamInfo.{side}.abbreviation")))


def flatten(raw: DataFrame) -> DataFrame:
    """The flat team-game log from the latest complete document of each game."""
    return flat_rows(checked(raw))


def flat_rows(docs: DataFrame) -> DataFrame:
    """:func:`flatten` for documents that are :func:`checked` already."""
    latest = latest_per_key(docs.where("complete"), ["game_id"], ["fetched_at"])
    rows = []
    for side in SIDES:
        stats = f"doc.{side}.teamStats"
        row = F.struct(
            code(side).alias("team"),
            F.col("game_id").alias("game_id"),
            parse_date(F.col("doc.gameDate"), "yyyy-MM-dd").alias("game_date"),
            to_whole(F.try_element_at(F.col(f"doc.{side}.pitchers"), F.lit(1))).alias("spID"),
            to_whole(F.col(f"{stats}.batting.runs")).alias("runs"),
            to_whole(F.col(f"{stats}.pitching.runs")).alias("runs_p"),
            *[to_number(F.col(f"{stats}.batting.{k}")).alias(c) for k, c in zip(schemas.BATTING_FIELDS, schemas.BATTING)],
            *[to_number(F.col(f"{stats}.pitching.{k}")).alias(c) for k, c in zip(schemas.PITCHING_FIELDS, schemas.PITCHING)],
            F.col("fetched_at").alias("loaded_at"),
        )
        rows.append(row)
    # Both sides come out of one pass over the parsed documents.
    return latest.where(~same_code()).select(F.inline(F.array(*rows)))


def same_code() -> Column:
    """Both sides carry one team code, so a log keyed by team and game cannot hold the game."""
    return code("home").eqNullSafe(code("away"))


def one_code_games(docs: DataFrame) -> DataFrame:
    """The :func:`checked` documents that :func:`flat_rows` leaves out because of :func:`same_code`."""
    latest = latest_per_key(docs.where("complete"), ["game_id"], ["fetched_at"]).where(same_code())
    return latest.select("game_id", "fetched_at", F.lit("same_code").alias("reason"))


def player_game_log(raw: DataFrame) -> DataFrame:
    """One row per player and game from the latest complete document of each game.

    Players are the entries named ``ID`` and digits. A count that is missing or no whole
    number is NULL, so a player who did not pitch has no pitching counts.
    """
    p = parsed(raw.select("game_id", "fetched_at", "payload"), PLAYERS_PAYLOAD).where(has_box())
    latest = latest_per_key(p, ["game_id"], ["fetched_at"])
    sides = F.array(*[
        F.struct(F.lit(s).alias("side"), code(s).alias("team"), F.col(f"doc.{s}.pitchers").alias("pitchers"),
                 F.col(f"doc.{s}.battingOrder").alias("order"), F.col(f"doc.{s}.players").alias("players"))
        for s in SIDES])
    rows = latest.select("game_id", parse_date(F.col("doc.gameDate"), "yyyy-MM-dd").alias("game_date"), F.inline(sides))
    rows = rows.select("*", F.explode("players").alias("name", "entry")).where(F.col("name").rlike("^ID[0-9]+$"))
    player = F.substring(F.col("name"), 3, 40).try_cast("bigint")
    rows = rows.withColumn("player_id", player).withColumn("line", F.from_json("entry", PLAYER))
    batted = F.exists("order", lambda x: F.coalesce(to_whole(x) == F.col("player_id"), F.lit(False)))
    pitched = to_whole(F.try_element_at("pitchers", F.lit(1))) == F.col("player_id")
    return rows.select(
        "game_id", "side", "player_id", "team", "game_date", F.col("line.position").alias("position"),
        (F.coalesce(batted, F.lit(False)) | F.coalesce(pitched, F.lit(False))).alias("started"),
        *[to_whole(F.col(f"line.stats.batting.{k}")).alias(c) for c, k in PLAYER_BATTING.items()],
        *[to_whole(F.col(f"line.stats.pitching.{k}")).alias(c) for c, k in PLAYER_PITCHING.items()])
