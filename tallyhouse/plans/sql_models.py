"""User-defined Spark SQL models, refreshed in the same way as the built-in fact tables."""

from collections.abc import Mapping
from datetime import date
from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import Grain, Lookback, get_window_start
from tallyhouse.sinks.maintenance import restate
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

# Value bound to ``:since`` on a full refresh.
MIN_DATE = date(1900, 1, 1)


def build_sql_model(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    target: str,
    sql: str,
    date_column: str | None = None,
    lookback: Lookback | None = None,
    grain: Grain = "day",
    scope: Mapping[str, str] | None = None,
) -> Table:
    """Run a query, given as inline SQL or a ``.sql`` file path, and write the result to ``target``.

    The query references warehouse or lake tables as ``{table}`` and may use the parameters
    ``:run_date``, ``:since`` and one for each key of ``scope``. ``lookback`` limits the overwrite to rows
    with ``date_column`` on or after ``:since``, and ``scope`` limits it to rows matching its column values,
    such as one tenant or event. With neither a date column nor a scope, the whole table is overwritten.
    """
    if lookback and not date_column:
        raise ValueError("A look-back needs a date column.")
    query = Path(sql).read_text() if sql.endswith(".sql") else sql
    since, scope = get_window_start(run_date, lookback, grain), scope or {}
    source_dfs = {
        name: _read_source(lake, warehouse, name)
        for _, name, _, _ in Formatter().parse(query)
        if name
    }
    if target in source_dfs:
        raise ValueError(f"The model {target} cannot read a table of its own name.")
    result_df = lake.spark.sql(
        query,
        args={**scope, "run_date": run_date, "since": since or MIN_DATE},
        **source_dfs,
    )
    table = warehouse.table(TableSpec(target, month_of=date_column))
    if date_column or scope:
        return restate(
            table,
            result_df,
            since,
            **{column: [value] for column, value in scope.items()},
        )
    table.replace(result_df)
    return table


def _read_source(lake: Lake, warehouse: Warehouse, table_name: str) -> DataFrame:
    warehouse_table = warehouse.table(table_name)
    return (
        warehouse_table.read() if warehouse_table.exists() else lake.table(table_name)
    )
