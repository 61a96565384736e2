"""Properties of the leak-free features on random small logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dugout.plans import features
from tests.helpers import log_rows

games = st.lists(st.tuples(st.integers(1, 12), st.integers(0, 9), st.sampled_from([7, 8])), min_size=6, max_size=16)


def as_log(spark, rows, changed=None):
    out = []
    for i, (day, runs, sp) in enumerate(sorted(rows)):
        r = 50 if changed == i else runs
        out.append({"game_id": i + 1, "day": day, "runs": r, "runs_p": r, "spID": sp})
    return log_rows(spark, out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=games, pick=st.integers(0, 15))
def test_strict_features_never_see_their_own_day(spark, rows, pick):
    pick = pick % len(rows)
    day_of = {i + 1: d for i, (d, _, _) in enumerate(sorted(rows))}
    changed_day = day_of[pick + 1]
    for job, col in ((features.attack_features_strict, "runs_x"), (features.defend_features_strict, "runs_p_x")):
        before = {r["game_id"]: r[col] for r in job(as_log(spark, rows)).collect()}
        after = {r["game_id"]: r[col] for r in job(as_log(spark, rows, changed=pick)).collect()}
        for g in set(before) | set(after):
            if day_of[g] <= changed_day:
                assert before.get(g) == after.get(g)
