"""Settings that the jobs bring to a session."""

from orderdesk import session


def test_tasks_are_kept_small_unless_the_session_sets_their_size(spark):
    shuffled, scanned = session.TASK_SIZES
    plain = session.tune(spark.newSession())
    assert (plain.conf.get(shuffled), plain.conf.get(scanned)) == ("16m", "32m")
    own = spark.newSession()
    own.conf.set(shuffled, "8m")
    assert session.tune(own).conf.get(shuffled) == "8m"
