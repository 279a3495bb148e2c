"""Export tables as CSV reports."""

from collections.abc import Sequence
from typing import Literal

from tallyhouse.functions.predicates import one_of
from tallyhouse.sinks.reports import Report
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake


def export_report(
    lake: Lake,
    warehouse: Warehouse,
    *,
    table: str,
    fields: Sequence[str],
    source: Literal["warehouse", "lake"] = "warehouse",
    name: str | None = None,
    tenants: Sequence[str] | None = None,
) -> Report:
    """Overwrite a sorted CSV report with a table's ``fields`` as strings, skipping any that the table lacks."""
    source_df = (
        warehouse.table(table).read() if source == "warehouse" else lake.table(table)
    )
    report = Report(warehouse, name or table)
    report.replace(source_df.where(one_of("business_type", tenants)), fields)
    return report
