"""Document DataFrame and corpus directory fixtures for the text operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listwright.llm.corpus import SCHEMAS
from tests.llm.texts import generate_edge_case_corpus


@pytest.fixture
def documents(table):
    """Build a DataFrame of texts with IDs from 0, plus optional constant columns to test column name collisions."""

    def build_df(texts, *extra_cols):
        return table("doc_id bigint, text string", *enumerate(texts)).withColumns(
            dict.fromkeys(extra_cols, lit("x"))
        )

    return build_df


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Write a corpus data directory. Rows may omit trailing columns, and unspecified tables are empty."""

    def write_corpus(**tables):
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


@pytest.fixture(scope="session")
def odd_texts():
    return generate_edge_case_corpus()
