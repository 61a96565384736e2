"""Rolling form features per team and per starting pitcher, attached to the next game.

For each team (or team and starting pitcher) the game log is ordered by
``(game_date, game_id)``. The *window* at row ``w`` is the mean of each statistic over
``w`` and its ``n - 1`` predecessors, and it is *complete* when all ``n`` values of
every statistic exist. A game ``g`` on date ``D`` takes its features from a window
that ends before it:

* default: the earliest complete window whose immediately following row is on ``D``.
  Both games of a doubleheader share it, and when the window before the day is
  incomplete the first game of the day can be the source (its result then leaks into
  the second game's features; :func:`dugout.plans.audits.same_day_leak_audit` counts
  these).
* strict: the window ending at the last row dated before ``D``; never a same-day game.

All of it is computed with windows over :func:`dugout.operators.windows.entity_frame`,
so a team with a huge share of the rows is split by period instead of landing in one
task, and no join fans a doubleheader out into pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout import schemas
from dugout.operators.windows import SPLIT_ROWS, complete_mean, entity_frame

ORDER = ["game_date", "game_id"]
N = 5


def form(
    log: DataFrame,
    entity: Sequence[str],
    stats: Sequence[str],
    n: int = N,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Window features of every log row of ``entity``.

    Adds to each row:
    ``win``   its own window: ``game_id``, ``game_date``, ``ok`` (complete) and the
              means ``m_<stat>``;
    ``next_date`` the date of the entity's following row (NULL for the last);
    ``src``   the default source window for the row's date (earliest complete window
              whose following row is on that date), or NULL;
    ``prior`` the window at the entity's last row before the row's date (complete or
              not), or NULL when there is none.
    """
    entity, stats = list(entity), list(stats)
    ef = entity_frame(log, entity, ORDER, back=n, ahead=1, split_rows=split_rows)
    frame = ef.rows(1 - n, 0)
    means = [complete_mean(c, frame, n).alias(f"m_{c}") for c in stats]
    step1 = ef.data.select(
        "*",
        F.lead("game_date", 1).over(ef.window).alias("next_date"),
        *means,
    )
    ok = F.lit(True)
    for c in stats:
        ok = ok & F.col(f"m_{c}").isNotNull()
    win = F.struct(
        F.col("game_id").alias("game_id"),
        F.col("game_date").alias("game_date"),
        ok.alias("ok"),
        *[F.col(f"m_{c}") for c in stats],
    )
    step2 = step1.select(
        *[c for c in step1.columns if not c.startswith("m_")],
        win.alias("win"),
    ).withColumn("_prev", F.lag("win", 1).over(ef.window))
    day = ef.same("game_date")
    step3 = (
        step2.withColumn("src", F.first(F.when(F.col("_prev.ok"), F.col("_prev")), ignorenulls=True).over(day))
        .withColumn("prior", F.first("_prev").over(day))
        .drop("_prev")
    )
    return ef.own(step3)


def recent_slice(log: DataFrame, since, entity: Sequence[str], n: int = N) -> DataFrame:
    """Rows dated on or after ``since`` plus each entity's last ``n`` rows before it:
    exactly what the windows of the recent games need. The tail is a per-entity top-k,
    which Spark limits per partition before shuffling."""
    from dugout.functions import date_param

    cut = date_param(since)
    recent = log.where(F.col("game_date") >= cut)
    order = Window.partitionBy(*entity).orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    tail = (log.where(F.col("game_date") < cut).withColumn("_rk", F.row_number().over(order))
            .where(F.col("_rk") <= n).drop("_rk"))
    return recent.unionByName(tail)


def _since(df: DataFrame, since) -> DataFrame:
    from dugout.functions import date_param

    return df if since is None else df.where(F.col("game_date") >= date_param(since))


def unpack(prefix: str, stats: Sequence[str], names: Sequence[str]) -> list:
    """Columns of a window struct under the output names."""
    return [F.col(f"{prefix}.m_{c}").alias(name) for c, name in zip(stats, names)]


# ---------------------------------------------------------------------------
# Rolling means (per row, under the statistic's own name)


def rolling(log: DataFrame, entity: Sequence[str], stats: Sequence[str], n: int = N,
            split_rows: int = SPLIT_ROWS) -> DataFrame:
    f = form(log, entity, stats, n, split_rows)
    return f.select(*entity, *[c for c in ("game_id", "game_date") if c not in entity],
                    *unpack("win", stats, stats))


def rolling_attack(log: DataFrame, n: int = N) -> DataFrame:
    """Mean of runs and each batting statistic over each team's last ``n`` games."""
    return rolling(log, ["team"], schemas.ATTACK_STATS, n)


def rolling_defend(log: DataFrame, n: int = N) -> DataFrame:
    """Mean of runs allowed and each pitching statistic over each team's last ``n`` games."""
    return rolling(log, ["team"], schemas.DEFEND_STATS, n)


def rolling_starter(log: DataFrame, n: int = N) -> DataFrame:
    """Mean of runs allowed and each pitching statistic over a starter's last ``n`` starts
    for that team; rows without a starter form no group."""
    starts = log.where(F.col("spID").isNotNull())
    f = form(starts, ["team", "spID"], schemas.DEFEND_STATS, n)
    return f.select("team", "spID", "game_id", "game_date", *unpack("win", schemas.DEFEND_STATS, schemas.DEFEND_STATS))


# ---------------------------------------------------------------------------
# Attack features


def attack_candidates(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Team batting form of every log row (see :func:`form`)."""
    return form(log, ["team"], schemas.ATTACK_STATS, n, split_rows)


def _attack_row(f: DataFrame, source: str) -> DataFrame:
    return f.select(
        "team", "game_id", "game_date", "spID",
        F.col(f"{source}.m_runs").alias("runs_x"),
        F.col("runs").alias("runs_y"),
        *unpack(source, schemas.BATTING, schemas.BATTING),
    )


def attack_features(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS, since=None) -> DataFrame:
    """Labelled batting features: the default source window of each game and the game's
    runs as label; rows with any NULL are dropped.

    With ``since``, only games dated on or after it are computed, from the recent slice
    of the log (same results for those games, a fraction of the work)."""
    if since is not None:
        log = recent_slice(log, since, ["team"], n)
    f = _since(attack_candidates(log, n, split_rows), since).where(F.col("src").isNotNull())
    return _attack_row(f, "src").na.drop("any")


def attack_features_strict(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS, since=None) -> DataFrame:
    """Leak-free batting features: the team's ``n`` games strictly before the game's date.
    With ``since``, only of games from that date on."""
    if since is not None:
        log = recent_slice(log, since, ["team"], n)
    f = _since(attack_candidates(log, n, split_rows), since).where(
        F.col("prior.ok") & F.col("runs").isNotNull() & F.col("spID").isNotNull()
    )
    return _attack_row(f, "prior")


def next_game_label_join(log: DataFrame, n: int = N) -> DataFrame:
    """Source window of each game: which earlier row's window its features come from."""
    f = attack_candidates(log, n).where(F.col("src").isNotNull())
    return f.select("team", "game_id", "game_date",
                    F.col("src.game_id").alias("source_game_id"), F.col("src.game_date").alias("source_date"))


def latest_form(log: DataFrame, entity: Sequence[str], stats: Sequence[str], n: int = N) -> DataFrame:
    """Each entity's most recent complete window."""
    f = form(log, entity, stats, n).where(F.col("win.ok"))
    latest = F.max_by(F.col("win"), F.struct("game_date", "game_id"))
    out = f.groupBy(*entity).agg(latest.alias("w"))
    return out.select(
        *entity,
        F.col("w.game_id").alias("as_of_game_id"),
        F.col("w.game_date").alias("as_of_date"),
        *unpack("w", stats, stats),
    )


def team_latest_form(log: DataFrame, n: int = N) -> DataFrame:
    """Each team's current batting form, ready for scoring its next game."""
    return latest_form(log, ["team"], schemas.ATTACK_STATS, n)


def starter_latest_form(log: DataFrame, n: int = N) -> DataFrame:
    """Each starter's current pitching form for a team, with the pair's number of starts."""
    starts = log.where(F.col("spID").isNotNull())
    latest = latest_form(starts, ["team", "spID"], schemas.DEFEND_STATS, n)
    counts = starts.groupBy("team", "spID").agg(F.count(F.lit(1)).alias("starts"))
    return latest.join(counts, ["team", "spID"]).select(
        "team", "spID", "as_of_game_id", "as_of_date", "starts", *schemas.DEFEND_STATS
    )


# ---------------------------------------------------------------------------
# Defend features: starter window first, team window as whole-row fallback


def distinct_starters(log: DataFrame) -> DataFrame:
    """Each team's starters in order of first appearance, with their number of starts."""
    starts = log.where(F.col("spID").isNotNull())
    first = F.min(F.struct("game_date", "game_id"))
    pairs = starts.groupBy("team", "spID").agg(first.alias("f"), F.count(F.lit(1)).alias("starts"))
    rank = F.row_number().over(Window.partitionBy("team").orderBy("f.game_date", "f.game_id"))
    return pairs.select(
        "team", "spID",
        F.col("f.game_date").alias("first_date"),
        F.col("f.game_id").alias("first_game_id"),
        "starts",
        rank.cast("int").alias("appearance"),
    )


def starter_candidates(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS,
                       firsts: DataFrame | None = None) -> DataFrame:
    """Complete starter windows by the date of the pitcher's next start for the team.

    One row per start ``s`` whose previous start by the same pitcher for the team has a
    complete window: ``team``, ``D`` (the date of ``s``), ``spID`` and the window ``w``,
    with the pitcher's first start for the team (``first_date``, ``first_game_id``).
    """
    starts = log.where(F.col("spID").isNotNull())
    cands = _starter_lags(starts, n, split_rows)
    if firsts is None:
        firsts = distinct_starters(log)
    return cands.join(firsts.select("team", "spID", "first_date", "first_game_id"), ["team", "spID"])


def _starter_lags(starts: DataFrame, n: int, split_rows: int) -> DataFrame:
    entity = ["team", "spID"]
    ef = entity_frame(starts, entity, ORDER, back=n, split_rows=split_rows)
    frame = ef.rows(1 - n, 0)
    stats = schemas.DEFEND_STATS
    step1 = ef.data.select("*", *[complete_mean(c, frame, n).alias(f"m_{c}") for c in stats])
    ok = F.lit(True)
    for c in stats:
        ok = ok & F.col(f"m_{c}").isNotNull()
    win = F.struct(F.col("game_id").alias("game_id"), F.col("game_date").alias("game_date"), ok.alias("ok"),
                   *[F.col(f"m_{c}") for c in stats])
    step2 = step1.select("team", "spID", "game_id", "game_date", "_own", "_part", win.alias("win"))
    step3 = step2.withColumn("w", F.lag("win", 1).over(ef.window))
    out = ef.own(step3).where(F.col("w.ok"))
    return out.select("team", F.col("game_date").alias("D"), "spID", "w")


def next_start_label_join(log: DataFrame, n: int = N) -> DataFrame:
    """Every complete starter window whose pitcher's next start for the team falls on a
    game's date, paired with each of the team's games on that date (pitchers are not
    matched to the game's own starter)."""
    cands = starter_candidates(log, n).select("team", "D", F.col("spID").alias("starter"),
                                              F.col("w.game_id").alias("source_game_id"))
    games = log.select("team", "game_id", F.col("game_date").alias("D"))
    return games.join(cands, ["team", "D"]).select("team", "game_id", "starter", "source_game_id")


def starter_choice(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS,
                   firsts: DataFrame | None = None) -> DataFrame:
    """Per (team, date): the winning starter window; the pitcher whose first start for the
    team is earliest, then the earliest window."""
    cands = starter_candidates(log, n, split_rows, firsts)
    rank = F.struct("first_date", "first_game_id", F.col("w.game_date").alias("wd"), F.col("w.game_id").alias("wg"))
    best = F.min_by(F.struct("spID", "w"), rank)
    return cands.groupBy("team", "D").agg(best.alias("pick")).select(
        "team", F.col("D").alias("game_date"), F.col("pick.spID").alias("pick_spID"), F.col("pick.w").alias("pick_w")
    )


def defend_sources(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS, since=None) -> DataFrame:
    """Per log row: the chosen pitching window (starter before team) and its kind.

    With ``since``, only games dated on or after it, from the recent slices of the team
    and starter sequences; first starts still come from the whole log."""
    firsts = distinct_starters(log)
    team_log, start_log = log, log.where(F.col("spID").isNotNull())
    if since is not None:
        team_log = recent_slice(log, since, ["team"], n)
        start_log = recent_slice(start_log, since, ["team", "spID"], n)
    team = _since(form(team_log, ["team"], schemas.DEFEND_STATS, n, split_rows), since)
    choice = starter_choice(start_log, n, split_rows, firsts)
    joined = team.join(choice, ["team", "game_date"], "left")
    is_starter = F.col("pick_w").isNotNull()
    return joined.select(
        *[c for c in team.columns if c not in ("win", "src", "prior", "next_date")],
        F.when(is_starter, F.lit("starter")).when(F.col("src").isNotNull(), F.lit("team")).alias("source"),
        F.when(is_starter, F.col("pick_spID")).otherwise(F.col("spID")).alias("src_spID"),
        F.when(is_starter, F.col("pick_w")).otherwise(F.col("src")).alias("chosen"),
    ).where(F.col("chosen").isNotNull())


def starter_else_team(log: DataFrame, n: int = N) -> DataFrame:
    """Which window each game's defend features come from: the starter's or the team's."""
    s = defend_sources(log, n)
    return s.select("team", "game_id", "source", F.col("src_spID").alias("spID"),
                    F.col("chosen.game_id").alias("source_game_id"))


def _defend_row(f: DataFrame, source: str, spid: str) -> DataFrame:
    return f.select(
        "team", "game_id", "game_date", F.col(spid).alias("spID"),
        F.col(f"{source}.m_runs_p").alias("runs_p_x"),
        F.col("runs_p").alias("runs_p_y"),
        *unpack(source, schemas.PITCHING, schemas.PITCHING),
    )


def defend_features(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS, since=None) -> DataFrame:
    """Labelled pitching features: the starter's window when one qualifies, else the
    team's; the game's runs allowed as label; rows with any NULL are dropped."""
    return _defend_row(defend_sources(log, n, split_rows, since), "chosen", "src_spID").na.drop("any")


def defend_features_strict(log: DataFrame, n: int = N, split_rows: int = SPLIT_ROWS, since=None) -> DataFrame:
    """Leak-free pitching features: the game's own starter's ``n`` starts before its date,
    else the team's ``n`` games before its date. With ``since``, only of games from that date on."""
    starts = log.where(F.col("spID").isNotNull())
    if since is not None:
        log, starts = recent_slice(log, since, ["team"], n), recent_slice(starts, since, ["team", "spID"], n)
    team = _since(form(log, ["team"], schemas.DEFEND_STATS, n, split_rows), since)
    starter = form(starts, ["team", "spID"], schemas.DEFEND_STATS, n, split_rows)
    own = starter.where(F.col("runs_p").isNotNull()).select("team", "game_id", F.col("prior").alias("sp_prior"))
    joined = team.where(F.col("spID").isNotNull() & F.col("runs_p").isNotNull()).join(own, ["team", "game_id"])
    chosen = F.when(F.col("sp_prior.ok"), F.col("sp_prior")).when(F.col("prior.ok"), F.col("prior"))
    return _defend_row(joined.withColumn("chosen", chosen).where(F.col("chosen").isNotNull()), "chosen", "spID")


# ---------------------------------------------------------------------------
# Jobs over a table folder


def _log(spark, data_dir: str, stats: Sequence[str] | None = None) -> DataFrame:
    """The deduplicated game log with the statistics ``stats`` (default: all), written to
    the shared folder: the feature windows and their heavy-entity checks all read it, each
    only its own columns, so the dedupe shuffle runs once and a lost executor does not
    replay it."""
    from dugout.session import fresh_path
    from dugout.sources.tables import game_log, read_table

    rows = read_table(spark, data_dir, "box_score")
    if stats is not None:
        rows = rows.select(*schemas.ID_COLUMNS, *stats, "loaded_at")
    path = fresh_path(spark, "game_log")
    game_log(rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def rolling_attack_job(spark, data_dir: str) -> DataFrame:
    return rolling_attack(_log(spark, data_dir, schemas.ATTACK_STATS))


def rolling_defend_job(spark, data_dir: str) -> DataFrame:
    return rolling_defend(_log(spark, data_dir, schemas.DEFEND_STATS))


def rolling_starter_job(spark, data_dir: str) -> DataFrame:
    return rolling_starter(_log(spark, data_dir, schemas.DEFEND_STATS))


def next_game_label_join_job(spark, data_dir: str) -> DataFrame:
    return next_game_label_join(_log(spark, data_dir, schemas.ATTACK_STATS))


def next_start_label_join_job(spark, data_dir: str) -> DataFrame:
    return next_start_label_join(_log(spark, data_dir, schemas.DEFEND_STATS))


def starter_else_team_job(spark, data_dir: str) -> DataFrame:
    return starter_else_team(_log(spark, data_dir, schemas.DEFEND_STATS))


def distinct_starters_job(spark, data_dir: str) -> DataFrame:
    return distinct_starters(_log(spark, data_dir, []))


def team_latest_form_job(spark, data_dir: str) -> DataFrame:
    return team_latest_form(_log(spark, data_dir, schemas.ATTACK_STATS))


def starter_latest_form_job(spark, data_dir: str) -> DataFrame:
    return starter_latest_form(_log(spark, data_dir, schemas.DEFEND_STATS))


def attack_features_strict_job(spark, data_dir: str) -> DataFrame:
    return attack_features_strict(_log(spark, data_dir, schemas.ATTACK_STATS))


def defend_features_strict_job(spark, data_dir: str) -> DataFrame:
    return defend_features_strict(_log(spark, data_dir, schemas.DEFEND_STATS))


def refresh_store(spark, data_dir: str, kind: str, store_path: str | None = None, since=None,
                  log: DataFrame | None = None) -> DataFrame:
    """Daily feature refresh: recompute features from the game log and append the rows
    whose (team, game_id) the store lacks; stored rows are never touched.

    ``kind`` is ``'attack'`` or ``'defend'``. Without ``store_path`` a new store under
    the session's shared folder is seeded from the landed ``<kind>_store`` table. With
    ``since`` (a date), only games from that date on are recomputed: the incremental
    daily run, whose windows cover the recent slice instead of the whole history.
    ``log`` passes an already deduplicated game log to share between refreshes.
    """
    from dugout.session import fresh_path
    from dugout.sources.store import insert_if_absent, seed_store
    from dugout.sources.tables import read_table

    table = f"{kind}_store"
    schema = schemas.ATTACK_STORE if kind == "attack" else schemas.DEFEND_STORE
    if store_path is None:
        store_path = fresh_path(spark, table)
        seed_store(spark, read_table(spark, data_dir, table), store_path)
    if log is None:
        log = _log(spark, data_dir, schemas.ATTACK_STATS if kind == "attack" else schemas.DEFEND_STATS)
    new = attack_features(log, since=since) if kind == "attack" else defend_features(log, since=since)
    new = new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return insert_if_absent(spark, new, store_path, ["team", "game_id"])


def attack_feature_refresh(spark, data_dir: str) -> DataFrame:
    return refresh_store(spark, data_dir, "attack")


def defend_feature_refresh(spark, data_dir: str) -> DataFrame:
    return refresh_store(spark, data_dir, "defend")


def attack_feature_refresh_since(spark, data_dir: str, since="2023-01-01", store_path: str | None = None) -> DataFrame:
    """The attack refresh in two runs: games before ``since``, then an incremental run from
    ``since`` on. The store ends as one full refresh leaves it; ``origin`` says whether a row
    was 'stored' already or came with the run 'before' or 'since'. A rerun adds nothing. A
    store that differs from what a full refresh would leave is an error."""
    from dugout.functions import date_param
    from dugout.session import fresh_path
    from dugout.sources.store import absent_rows, insert_if_absent, path_exists, seed_store
    from dugout.sources.tables import read_table

    store_path = store_path or fresh_path(spark, "attack_store")
    if not path_exists(spark, store_path):
        seed_store(spark, read_table(spark, data_dir, "attack_store").withColumn("origin", F.lit("stored")), store_path)
    log = _log(spark, data_dir, schemas.ATTACK_STATS)
    # Windows only look back, so earlier games need no later rows.
    earlier = attack_features(log.where(F.col("game_date") < date_param(since)))
    for origin, rows in (("before", earlier), ("since", attack_features(log, since=since))):
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ATTACK_STORE.fields], F.lit(origin).alias("origin"))
        store = insert_if_absent(spark, rows, store_path, ["team", "game_id"])
    columns = [F.col(f.name).cast(f.dataType) for f in schemas.ATTACK_STORE.fields]
    found, kept = store.select(*columns), store.where("origin = 'stored'").select(*columns)
    wanted = kept.unionByName(absent_rows(attack_features(log).select(*columns), kept, ["team", "game_id"]).select(*columns))
    if not found.exceptAll(wanted).unionByName(wanted.exceptAll(found)).isEmpty():
        raise ArithmeticError(f"the incremental refresh of {store_path} differs from a full one")
    return store
