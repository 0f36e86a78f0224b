from threading import Event

import pytest

from starloom.concurrency import LazyTables, run_for_each, run_concurrently
from starloom.session import SKEW_DEFAULTS, configure_session


def test_job_defaults_do_not_override_user_config(spark):
    session, (overridden_key, *default_keys) = spark.newSession(), SKEW_DEFAULTS
    session.conf.set(overridden_key, "false")
    configure_session(session)
    assert session.conf.get(overridden_key) == "false"
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(session.conf.get(key) == SKEW_DEFAULTS[key] for key in default_keys)


def test_configure_session_leaves_codegen_and_case_mapping_unset(spark):
    session = spark.newSession()
    config_keys = [
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.icu.caseMappings.enabled",
    ]
    for key in config_keys:
        session.conf.unset(key)
    assert [configure_session(session).conf.get(key, None) for key in config_keys] == [
        None,
        None,
    ]


def test_lazy_table_is_built_once_under_concurrent_access(spark):
    build_calls = []

    def build(name):
        build_calls.append(name)
        return spark.range(spark.range(3).count())

    tables = LazyTables(spark, build)
    run_for_each(spark, "abcd", lambda _: tables["numbers"])
    assert build_calls == ["numbers"]


def test_run_concurrently_raises_only_after_other_actions_finish(spark):
    finished = Event()

    def fail():
        raise InterruptedError

    def count():
        spark.range(3).count()
        finished.set()

    with pytest.raises(InterruptedError):
        run_concurrently(spark, {"fail": fail, "count": count})
    assert finished.is_set()
