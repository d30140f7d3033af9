"""End-to-end tests for the standard loads, from source SQL to target table."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from factload import (
    LoadError,
    LoadSpec,
    Period,
    RepeatedNewKeys,
    SchemaMismatch,
    SettingsError,
    Validation,
    backfill_load,
    full_load,
    high_water_mark_load,
    incremental_load,
    open_table,
    screened_load,
    upsert_load,
    validated_load,
)
from factload.operators.key_summary import probe_bloom_filter
from factload.session import get_shared_dir
from tests.support import (
    assert_rows_equal,
    inject_failure,
    make_df,
    compute_expected_key,
)

SPEC = LoadSpec(
    source="SELECT s.id, n.name FROM landed AS s LEFT JOIN names AS n USING (code) WHERE :wanted",
    target="facts",
    natural_key=["id"],
    surrogate_key="sk",
    params={"wanted": True},
)
EXISTING_ROWS = [(1, "stale", "issued before")]
NEW_ROWS = [
    (2, "b", compute_expected_key(2)),
    (2, "B", compute_expected_key(2)),
    (3, None, compute_expected_key(3)),
]
NULL_KEY_ROWS = [(None, "a", compute_expected_key())]


@pytest.fixture(autouse=True)
def facts(spark, database):
    landed_df = make_df("id int, code int", [(1, 10), (2, 20), (3, 99), (None, 10)])
    landed_df.createTempView("landed")
    make_df("code int, name string", [(10, "a"), (20, "b"), (20, "B")]).createTempView(
        "names"
    )
    table = open_table(spark, "facts")
    table.overwrite(make_df("id bigint, name string, sk string", EXISTING_ROWS))
    yield table
    spark.catalog.dropTempView("landed")
    spark.catalog.dropTempView("names")


def test_incremental_load_inserts_new_keys_once_and_null_keys_every_run(
    spark, facts, caplog
):
    caplog.set_level(logging.INFO, "factload")
    first = incremental_load(spark, SPEC)
    second = incremental_load(spark, SPEC)
    assert (first.batch_rows, first.merged_rows, second.merged_rows) == (5, 4, 1)
    assert_rows_equal(facts.read(), EXISTING_ROWS + NEW_ROWS + NULL_KEY_ROWS * 2)
    assert "4 rows merged into facts from 5 batch rows" in caplog.text


def test_load_without_new_records_skips_write(spark, facts, caplog):
    caplog.set_level(logging.INFO, "factload")
    spec = replace(SPEC, null_safe_keys=True)
    incremental_load(spark, spec)
    files_before = set(facts.read().inputFiles())

    rerun_result = incremental_load(spark, spec)
    empty_result = incremental_load(spark, spec.with_params({"wanted": False}))
    assert [
        (result.batch_rows, result.wrote) for result in (rerun_result, empty_result)
    ] == [(5, False), (0, False)]
    assert set(facts.read().inputFiles()) == files_before
    assert "no new records for facts" in caplog.text
    assert not list(Path(get_shared_dir(spark)).glob("factload-spool-*"))


def test_load_id_makes_null_key_inserts_idempotent(spark, facts):
    results = [incremental_load(spark, SPEC, "tonight") for _ in range(2)]
    assert [result.inserted_rows for result in results] == [4, 4]
    assert_rows_equal(facts.read(), EXISTING_ROWS + NEW_ROWS + NULL_KEY_ROWS)


def test_natural_key_overwritten_by_surrogate_key_still_matches(spark):
    spec = LoadSpec("SELECT explode(:ids) AS id", "hashed", "id", surrogate_key="id")
    full_load(spark, spec.with_params({"ids": ["a"]}))
    incremental_load(spark, spec.with_params({"ids": ["a", "b"]}))
    assert_rows_equal(
        spark.table("hashed"),
        [(compute_expected_key("a"),), (compute_expected_key("b"),)],
    )


def test_duplicate_new_keys_raise_when_disallowed(spark, facts):
    with pytest.raises(RepeatedNewKeys, match="1 repeated keys") as exc_info:
        incremental_load(spark, replace(SPEC, refuse_repeated_keys=True))
    assert_rows_equal(exc_info.value.keys, [(2, 2)])
    assert_rows_equal(facts.read(), EXISTING_ROWS)


def test_latest_by_selects_latest_version_of_each_new_key(spark, facts):
    source_df = make_df(
        "id int, name string, at int", [(2, "late", 2), (2, "early", 1), (1, "x", 1)]
    )
    incremental_load(
        spark,
        replace(SPEC, source=source_df, latest_by="at", refuse_repeated_keys=True),
    )
    assert_rows_equal(
        facts.read(), [*EXISTING_ROWS, (2, "late", compute_expected_key(2))]
    )


@pytest.mark.parametrize("load", [full_load, incremental_load, upsert_load])
def test_failure_is_logged_with_cause_and_reraised(spark, facts, caplog, load):
    with pytest.raises(AnalysisException):
        load(spark, replace(SPEC, source="SELECT * FROM absent"))
    assert f"{load.__name__} failed: [TABLE_OR_VIEW_NOT_FOUND]" in caplog.text
    with pytest.raises(SchemaMismatch):
        load(spark, replace(SPEC, natural_key=["absent"]))
    assert_rows_equal(facts.read(), EXISTING_ROWS)


def test_full_load_overwrites_rows_and_schema_or_creates_target(spark):
    spec = replace(SPEC, source="SELECT id FROM landed", surrogate_length=5)
    for target in ("facts", "new_facts"):
        assert full_load(spark, replace(spec, target=target)).inserted_rows == 4
        assert spark.table(target).dtypes == [("id", "int"), ("sk", "string")]
        assert_rows_equal(
            spark.table(target),
            [(n, compute_expected_key(n, length=5)) for n in (1, 2, 3, None)],
        )


def test_full_load_rejects_source_below_min_share(spark, facts):
    empty_spec = SPEC.with_params({"wanted": False})
    with pytest.raises(LoadError, match="the 1 rows of facts with 0"):
        full_load(spark, replace(empty_spec, min_share=0.5))
    assert_rows_equal(facts.read(), EXISTING_ROWS)
    assert full_load(spark, replace(SPEC, min_share=0.5)).inserted_rows == 5
    assert full_load(spark, empty_spec).wrote and facts.read().isEmpty()


def test_upsert_inserts_new_rows_and_updates_existing_rows(spark, facts):
    result = upsert_load(spark, replace(SPEC, excluded_columns=["sk"]))
    assert (result.batch_rows, result.inserted_rows, result.updated_rows) == (5, 4, 1)
    assert_rows_equal(
        facts.read(), [(1, "a", "issued before"), *NEW_ROWS, *NULL_KEY_ROWS]
    )


def test_screened_load_matches_incremental_load(spark, facts):
    results = [screened_load(spark, SPEC, "facts_keys") for _ in range(2)]
    assert [(result.batch_rows, result.inserted_rows) for result in results] == [
        (5, 4),
        (5, 1),
    ]
    assert_rows_equal(facts.read(), EXISTING_ROWS + NEW_ROWS + NULL_KEY_ROWS * 2)
    with pytest.raises(SettingsError):
        screened_load(spark, replace(SPEC, null_safe_keys=True), "facts_keys")


def test_screened_load_reuses_bloom_filter_until_another_load_writes(spark, facts):
    def make_single_row_spec(row_id):
        return replace(SPEC, source=make_df("id int", [(row_id,)]))

    screened_load(spark, make_single_row_spec(7), "facts_keys")
    bloom_filter_files = spark.table("facts_keys").inputFiles()
    assert not screened_load(spark, make_single_row_spec(7), "facts_keys").wrote
    assert spark.table("facts_keys").inputFiles() == bloom_filter_files

    incremental_load(spark, make_single_row_spec(8))
    assert not screened_load(spark, make_single_row_spec(8), "facts_keys").wrote


def test_screened_load_matches_key_with_different_source_type(spark, facts):
    source_df = make_df("id string", [("001",)])
    assert not screened_load(spark, replace(SPEC, source=source_df), "facts_keys").wrote


def test_bloom_filter_grows_with_target(spark, facts):
    for ids in (range(10, 110), range(110, 10_110)):
        screened_load(
            spark, replace(SPEC, source=spark.range(ids.start, ids.stop)), "facts_keys"
        )
    key_schema = facts.read().select("id").schema
    unseen_df = probe_bloom_filter(
        spark.range(20_000, 25_000), spark.table("facts_keys"), key_schema
    )
    assert unseen_df.where("maybe_known").count() < 0.02 * 5000


@pytest.mark.parametrize("load", [incremental_load, upsert_load])
def test_key_is_cast_to_target_type_before_matching_and_hashing(spark, load):
    open_table(spark, "days").overwrite(make_df("day date, sk string"))
    spec = LoadSpec(
        make_df("day timestamp_ntz", [(datetime(2025, 3, 1, 9),)]), "days", "day", "sk"
    )
    assert [load(spark, spec).inserted_rows for _ in range(2)] == [1, 0]
    assert_rows_equal(
        spark.table("days"), [(date(2025, 3, 1), compute_expected_key("2025-03-01"))]
    )


@pytest.mark.parametrize("load", [incremental_load, upsert_load])
@pytest.mark.parametrize("stored_ids", [0, 20_000])
def test_source_is_evaluated_once(spark, facts, load, stored_ids):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts.append(spark.range(100, 100 + stored_ids))
    rows_read = spark.sparkContext.accumulator(0)
    source_df = make_df(
        "id int, name string, at int", [(1, "a", 1), (2, "b", 1), (None, "n", 1)]
    )
    load(
        spark,
        replace(
            SPEC,
            source=source_df.mapInArrow(count_rows, source_df.schema),
            latest_by="at",
        ),
    )
    assert rows_read.value == 3


def test_upsert_hashes_only_latest_versions(spark, monkeypatch):
    original_keyed, hashed_counts = LoadSpec.keyed, []
    monkeypatch.setattr(
        LoadSpec,
        "keyed",
        lambda spec, df: hashed_counts.append(df.count()) or original_keyed(spec, df),
    )
    source_df = make_df(
        "id int, name string, at int", [(2, "late", 2), (2, "early", 1)]
    )
    upsert_load(spark, replace(SPEC, source=source_df, latest_by="at"))
    assert hashed_counts == [1]


def test_stages_are_logged_as_they_start(spark, caplog):
    caplog.set_level(logging.INFO, "factload")
    with pytest.raises(Exception, match="made to fail"):
        incremental_load(
            spark, replace(SPEC, source=inject_failure(spark.range(900), "id", 5))
        )
    assert [message.partition(":")[0] for message in caplog.messages[:2]] == [
        "query",
        "filter",
    ]
    assert "(stage: filter)" in caplog.text


def test_high_water_mark_advances_with_loaded_rows(spark):
    early = datetime(2025, 3, 9, 2, 30)
    late = datetime(2025, 3, 9, 2, 30, 0, 1)
    table = open_table(spark, "marked")
    table.overwrite(
        make_df("id int, tbl_crt_dttm timestamp_ntz, tbl_updt_dttm timestamp_ntz")
    )

    def load(rows):
        spec = LoadSpec(make_df("id int, landed timestamp_ntz", rows), "marked", ["id"])
        return high_water_mark_load(spark, spec, landed_at="landed")

    assert load([(1, early), (None, early)]).inserted_rows == 2
    assert load([(None, early), (2, early), (1, late), (3, late)]).batch_rows == 2
    assert_rows_equal(
        table.read(), [(1, early, early), (None, early, early), (3, late, late)]
    )


def test_backfill_is_idempotent(spark):
    period_start = datetime(2025, 3, 1)
    period_end = datetime(2025, 4, 1)
    table = open_table(spark, "dated")
    table.overwrite(
        make_df("id int, at timestamp_ntz", [(1, period_start), (2, period_end)])
    )
    spec = LoadSpec(
        make_df("id int, at timestamp_ntz", [(2, period_start), (3, period_end)]),
        table,
        ["id"],
    )
    for _ in range(2):
        result = backfill_load(spark, spec, Period("at", period_start, period_end))
        assert (result.inserted_rows, result.deleted_rows) == (1, 1)
        assert_rows_equal(table.read(), [(2, period_start), (2, period_end)])


def test_validated_load_records_every_outcome_and_is_idempotent(spark, facts):
    rejection_rules = {"no_key": col("id").isNull(), "no_name": col("name").isNull()}
    validation = Validation(rejection_rules, quarantine="rejects", ledger="ledger")
    for _ in range(2):
        result = validated_load(spark, SPEC, validation, load_id="tonight")
        assert (result.batch_rows, result.inserted_rows) == (5, 2)
        assert_rows_equal(facts.read(), EXISTING_ROWS + NEW_ROWS[:2])
        assert_rows_equal(
            spark.table("rejects"), [(None, "a", "no_key"), (3, None, "no_name")]
        )
        outcome_counts_df = spark.table("ledger").groupBy("outcome").count()
        assert_rows_equal(
            outcome_counts_df, [("known", 1), ("inserted", 2), ("rejected", 2)]
        )


@pytest.mark.parametrize("settings", [{"surrogate_length": 0}, {"natural_key": []}])
def test_invalid_settings_raise_on_construction(settings):
    with pytest.raises(SettingsError):
        replace(SPEC, **settings)
