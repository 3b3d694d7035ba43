"""DuckDB SQL for the streamed employee history. Other streamed tables match their batch rebuilds."""

from tallyhouse.plans.dimensions_sql import DIM_EMPLOYEES

EMPLOYEE_HISTORY = f"SELECT * EXCLUDE (employee_sk) FROM ({DIM_EMPLOYEES})"
