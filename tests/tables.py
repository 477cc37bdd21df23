"""Writing small hand-made tables as a tables folder, for tests."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def write_tables(tables: dict[str, tuple[pd.DataFrame, pa.Schema]]) -> str:
    folder = tempfile.mkdtemp(prefix="taxaframe-tables-")
    for name, (df, schema) in tables.items():
        pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False),
                       os.path.join(folder, f"{name}.parquet"))
    return folder


S, L, I, D = pa.string(), pa.int64(), pa.int32(), pa.float64()

HITS_SCHEMA = pa.schema([("hit_no", L), ("asv", S), ("taxid", S), ("accession", S),
                         ("title", S), ("query_length", I), ("align_length", I),
                         ("nident", I), ("pident", D), ("bitscore", D), ("evalue", D),
                         ("score", I)])
COUNTS_SCHEMA = pa.schema([("sample_id", S), ("asv", S), ("count", L), ("run_id", S)])
MANIFEST_SCHEMA = pa.schema([("id", S), ("genus", S), ("species", S), ("strain", S)])
CATALOG_SCHEMA = pa.schema([("id", S), ("genus", S), ("species", S), ("file", S)])
RULES_SCHEMA = pa.schema([("rule_no", I), ("A", S), ("B", S)])
PROFILE_SCHEMA = pa.schema([("sample_id", S), ("genome_id", S), ("abundance", D),
                            ("genus", S), ("species", S)])
