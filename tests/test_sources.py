"""Tests for page readers and table writers."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from rentloom.plans.ingest import ingest_pages
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.pages import parse_pages, read_page_files
from rentloom.sources.store import LAYERS, Table, TableStore
from tests.builders import (
    make_response_body,
    make_input_df,
    make_listing_node,
    page,
    make_df,
)
from tests.comparing import assert_same_rows, rows_of

UNPARTITIONED_TABLE = Table("mart", "plain")
PARTITIONED_TABLE = Table("mart", "by_day", partition_by="day")


def test_valid_page_requires_single_json_document_with_edges_array(spark):
    valid_body = make_response_body([make_listing_node("a")])
    # These bodies are intentionally malformed.
    invalid_bodies = [
        None,
        "",
        "null",
        "<html>Try again</html>",
        '{"errors": [], "data": null}',
        '{"data": {"rentalListings": {"edges": {}}}}',
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        valid_body + '],"closed":true} junk',
        valid_body + ',{"seal":""}] junk',
        valid_body + "]",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("1000", "NaN"),
    ]
    bodies = [
        valid_body,
        f"\n {valid_body} \n",
        make_response_body([]),
        make_response_body([None]),
        valid_body.replace('"edges": [', '"edges": [7, '),
        *invalid_bodies,
    ]
    pages_df = make_input_df(
        spark,
        "listing_pages",
        [page(1, page_no, body) for page_no, body in enumerate(bodies)],
    )
    assert_same_rows(
        parse_pages(pages_df).select("page_no", "is_bad"),
        [(page_no, body in invalid_bodies) for page_no, body in enumerate(bodies)],
    )


def test_non_object_edges_parse_as_null_without_affecting_valid_edges(spark):
    # The non-object edges are synthetic test data.
    body = make_response_body(
        [make_listing_node("a"), make_listing_node("b")], total=5
    ).replace('}, {"node"', '}, 7, "text", [1], {"node"')
    parsed_df = parse_pages(make_input_df(spark, "listing_pages", [page(1, 1, body)]))
    actual = rows_of(parsed_df.select("is_bad", "total_count", "edges.node.id"))
    assert actual == [(False, 5, ["a", None, None, None, "b"])]


def test_crawl_id_and_page_number_are_parsed_from_file_path(spark, tmp_path):
    body_by_page = {
        (7, 1): make_response_body([make_listing_node("a")]).replace(", ", ",\n"),
        (7, 12): "not json",
        (8, 1): "",
    }
    for (crawl_id, page_no), body in body_by_page.items():
        (tmp_path / f"crawl-{crawl_id}").mkdir(exist_ok=True)
        (tmp_path / f"crawl-{crawl_id}" / f"page-{page_no:05}.json").write_text(body)
    (tmp_path / "crawl-7" / "notes.txt").write_text("not a page")
    pages_df = read_page_files(spark, str(tmp_path))
    assert_same_rows(
        pages_df.drop("fetched_at"),
        [(*key, body) for key, body in body_by_page.items()],
    )


def test_empty_page_file_invalidates_crawl(spark, store, tmp_path):
    (tmp_path / "crawl-1").mkdir()
    (tmp_path / "crawl-1" / "page-1.json").write_text(
        make_response_body([make_listing_node("a"), make_listing_node("b")])
    )
    (tmp_path / "crawl-1" / "page-2.json").touch()
    result = ingest_pages(read_page_files(spark, str(tmp_path)), store)
    assert (rows_of(result.listings), rows_of(result.bad_pages)) == ([], [(1, 2)])


def test_create_layers_is_idempotent(spark, store):
    store.create_layers(*LAYERS)
    store.create_layers(*LAYERS)
    assert all(spark.catalog.databaseExists(store.prefix + layer) for layer in LAYERS)


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_replace_supports_self_overwrite_and_preserves_table_on_failed_write(
    spark, store, table
):
    initial_df = store.replace(
        table,
        make_df(spark, "day int, amount int", [(1, 10), (2, 20)]),
        run_id="it's run 1",
    )
    with pytest.raises(PySparkException):
        store.replace(table, initial_df.selectExpr("day", "int(amount / 0) AS amount"))
    assert store.run_of(table) == "it's run 1"
    store.replace(
        table,
        store.read(table).filter("day = 2").selectExpr("day", "amount + 1 AS amount"),
    )
    assert rows_of(spark.sql(f"SELECT day, amount FROM {store.name_of(table)}")) == [
        (2, 21)
    ]


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_publish_is_atomic_across_catalog_calls(spark, store, table, monkeypatch):
    old_rows = [(1, 10), (2, 20)]
    new_rows = [(2, 21, "wider"), (3, 30, "rows")]
    store.replace(table, make_df(spark, "day int, amount int", old_rows), run_id="old")
    draft = store.write_draft(
        table, make_df(spark, "day int, amount int, note string", new_rows)
    )
    reader = TableStore(spark.newSession(), store.root, store.prefix)
    snapshots = []

    def run_sql_and_snapshot(statement):
        result = type(spark).sql(spark, statement)
        snapshots.append((reader.run_of(table), sorted(rows_of(reader.read(table)))))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    store.publish(draft, run_id="new")
    commit_index = snapshots.index(("new", new_rows))
    assert commit_index > 1 and snapshots == [("old", old_rows)] * commit_index + [
        ("new", new_rows)
    ] * (len(snapshots) - commit_index)


def test_replace_refuses_to_overwrite_managed_table(spark, store):
    store.create_layers(UNPARTITIONED_TABLE.layer)
    spark.range(2).write.saveAsTable(store.name_of(UNPARTITIONED_TABLE))
    with pytest.raises(ValueError, match="not published by a store"):
        store.replace(UNPARTITIONED_TABLE, spark.range(5))
    assert store.read(UNPARTITIONED_TABLE).count() == 2


def test_append_matches_columns_by_name(spark, store):
    store.append(UNPARTITIONED_TABLE, make_df(spark, "a int, b int", [(1, 2)]))
    store.append(UNPARTITIONED_TABLE, make_df(spark, "b int, a int", [(4, 3)]))
    assert_same_rows(store.read(UNPARTITIONED_TABLE), [(1, 2), (3, 4)])


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_publish_changes_overwrites_only_matching_keys(spark, store, table):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    steps = [
        ([(1, day1), (2, day2), (3, day2)], [(1, day1), (2, day2), (3, day2)]),
        ([(4, day2), (5, day3)], [(1, day1), (4, day2), (5, day3)]),
        ([(6, day3), (7, day3)], [(1, day1), (4, day2), (6, day3), (7, day3)]),
        ([(8, day2)], [(1, day1), (8, day2), (6, day3), (7, day3)]),
    ]
    drafts = [
        store.write_draft(table, make_df(spark, "amount int, day date", rows))
        for rows, _ in steps
    ]
    for draft, (_, expected) in zip(drafts, steps):
        store.publish_changes(draft, ["day"], max_changes=2)
        assert_same_rows(store.read(table), expected)
    assert store.unused_folders(table) == sorted(draft.path for draft in drafts[1:])


def test_keyed_table_upserts_deletes_and_ignores_replayed_batches(spark, store):
    table = KeyedTable(store, UNPARTITIONED_TABLE, ["key"], max_batches=2)
    batches = [
        (
            [("a", 1, False), ("a", 2, False), ("b", 3, False), (None, 4, False)],
            [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        ),
        ([("a", 5, False), ("c", 6, False)], [("a", 5), ("b", 3), ("c", 6), (None, 4)]),
        ([("b", None, True), (None, 7, False)], [("a", 5), ("c", 6), (None, 7)]),
        ([], [("a", 5), ("c", 6), (None, 7)]),
    ]
    for batch_id, (changes, expected) in enumerate(batches):
        changes_df = make_df(
            spark, "key string, value int, is_deleted boolean", changes
        )
        table.merge(changes_df, batch_id)
        table.merge(changes_df, batch_id)
        assert_same_rows(table.read(), expected)
    with pytest.raises(RuntimeError, match="expects batch 4"):
        table.merge(changes_df, 9)
