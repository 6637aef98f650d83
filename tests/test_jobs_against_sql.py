"""Tests that each job with a reference SQL query matches it, even on deliberately dirty data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fitloom.cli import available_jobs
from fitloom.plans.cars import sql as car_sql
from fitloom.plans.digits import sql as digit_sql
from fitloom.plans.passengers import sql as passenger_sql
from fitloom.plans.reviews import sql as review_sql
from fitloom.plans.taxi import sql as taxi_sql
from fitloom.sources.tables import RAW_FORMATS
from tests.support import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("scalable_plans")

JOBS = available_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (car_sql, digit_sql, passenger_sql, review_sql, taxi_sql)
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}
PROTECTED_COLUMNS = ("line_id", "file_no", "passenger_id", "word", "vector")


def inject_dirty_data(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Shuffle rows, duplicate some under other keys, and inject null, NaN, inf and empty values."""
    n = table.num_rows
    table = table.take(rng.permutation(n))
    source_indices = np.where(rng.random(n) < 0.1, 0, np.arange(n))
    for column_index, field in enumerate(table.schema):
        if field.name in PROTECTED_COLUMNS:
            continue
        values = table[field.name].take(source_indices)
        dirty_values = {pa.float64(): [np.nan, np.inf, -np.inf], pa.string(): [""]}.get(
            field.type, []
        )
        for dirty_value in [None, *dirty_values]:
            values = pc.if_else(
                rng.random(n) < 0.02, pa.scalar(dirty_value, field.type), values
            )
        table = table.set_column(column_index, field.name, values)
    return table


@pytest.fixture(scope="module")
def spoilt_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("spoilt")
    rng = np.random.default_rng(0)
    for name in RAW_FORMATS:
        table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        pq.write_table(inject_dirty_data(table, rng), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, spoilt_dir, name):
    result = JOBS[name](spark, spoilt_dir)
    assert_tables_equal(result.toArrow(), run_sql(spoilt_dir, SQL_STATEMENTS[name]))
