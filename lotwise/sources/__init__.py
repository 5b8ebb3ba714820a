"""Sources and sinks: Parquet inputs, CSV in and out, JDBC append and range reads."""

from lotwise.sources.tables import RawInputs, bind_by_name, read_inputs, read_table

__all__ = ["RawInputs", "bind_by_name", "read_inputs", "read_table"]
