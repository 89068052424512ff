from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    """Create an input directory of empty tables with the sample dataset's schemas."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)
