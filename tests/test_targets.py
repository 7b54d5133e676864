"""Contract tests for catalog, bucketed and JDBC tables. All credentials are fake."""

from dataclasses import replace

import pytest

from tests.support import collect_multiset, create_df, make_spec
from weighbridge.plans.load import bucketed_spec_table, spec_table
from weighbridge.schema import KEY_COLUMNS
from weighbridge.specs import curate
from weighbridge.storage import generate_unique_name


def curate_with_models(spark, *models):
    return curate(create_df(spark, [make_spec(model=model) for model in models]))


@pytest.fixture
def catalog_table(folder):
    return spec_table(generate_unique_name("motorcycles"), folder / "100% odd name")


@pytest.fixture
def bucketed_table(folder):
    return bucketed_spec_table(folder / "100% odd name", KEY_COLUMNS)


def test_ensure_reregisters_dropped_catalog_table_with_existing_data(
    spark, catalog_table
):
    catalog_table.ensure()
    catalog_table.replace(curate_with_models(spark, "First"))
    catalog_table.replace(
        catalog_table.read().union(curate_with_models(spark, "Second"))
    )
    spark.sql(f"DROP TABLE {catalog_table.name}")
    catalog_table.ensure()
    assert collect_multiset(catalog_table.read(), "model") == {"First": 1, "Second": 1}
