"""Every query with reference SQL returns what DuckDB returns on the same tables."""

import duckdb
import pytest

from tessera.plans import catalog
from tessera.plans.compare import diff
from tessera.plans.reference_sql import reference_sql

TABLES = ["text_lines", "trade_records", "fire_readings", "fasta_lines", "word_count_shards", "temp_partials"]
SQL = reference_sql()
# Results of millions of rows are written and compared inside DuckDB.
LARGE = {"word_cooccurrence_in_line"}
# Set-aside rows that the small sample folders happen not to contain.
MAY_BE_EMPTY = {"word_count_shard_invalid_lines"}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scratch, name, folder):
    path = f"{data_root}/{folder}"
    if name in LARGE:
        getattr(catalog, name)(spark, path).write.parquet(f"{scratch}/result")
        con = _duck(path)
        con.execute(f"CREATE TABLE expected AS {SQL[name]}")
        con.execute(f"CREATE TABLE actual AS SELECT * FROM read_parquet('{scratch}/result/*.parquet')")
        count = lambda query: con.execute(f"SELECT count(*) FROM ({query})").fetchone()[0]
        assert count("FROM actual") == count("FROM expected") > 0
        assert count("FROM actual EXCEPT FROM expected") == 0
        return
    expected = _duck(path).execute(SQL[name]).df()
    actual = getattr(catalog, name)(spark, path).toPandas()
    assert list(actual.columns) == list(expected.columns)
    problems = diff(actual, expected)
    assert not problems, problems
    if folder == "sf0.01" and name not in MAY_BE_EMPTY:
        assert len(actual) > 0
