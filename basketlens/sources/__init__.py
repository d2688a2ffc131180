"""Input schemas, readers for the raw retail files and writers for model tables."""

from basketlens.sources.readers import read_csv_input, read_input, read_inputs
from basketlens.sources.schemas import INPUT_SCHEMAS
from basketlens.sources.sinks import read_model_table, write_tables

__all__ = [
    "INPUT_SCHEMAS",
    "read_csv_input",
    "read_input",
    "read_inputs",
    "read_model_table",
    "write_tables",
]
