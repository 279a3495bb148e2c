"""Sales reports over the current version of each CRM record."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.crm.records import get_current_records
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.graph import roll_up_hierarchy
from tallyhouse.operators.joins import lookup

MONEY_TYPE = "decimal(18, 2)"


def build_lead_funnel(versions: DataFrame) -> DataFrame:
    """Count leads at each funnel stage (created, converted, opportunity, won) by month, source and project."""
    leads = get_current_records(
        versions,
        "Lead",
        lead_source=("LeadSource", "string"),
        project=("Project__c", "string"),
        converted=("IsConverted", "boolean"),
    )
    opportunities = get_current_records(
        versions,
        "Opportunity",
        lead_id=("LeadNumber__c", "string"),
        won=("IsWon", "boolean"),
    )
    outcomes = aggregate(opportunities, ["lead_id"], won="bool_or(won <=> true)")
    leads_with_outcomes = leads.join(
        outcomes.withColumnRenamed("lead_id", "record_id"), "record_id", "left"
    )
    return aggregate(
        leads_with_outcomes.fillna("undefined").selectExpr(
            "*", "trunc(created_date, 'month') AS lead_month"
        ),
        ["lead_month", "lead_source", "project"],
        lead_count="count(*)",
        converted_count="count_if(converted)",
        opportunity_count="count(won)",
        won_count="count_if(won)",
        win_rate="count_if(won) / count(*)",
    )


def compute_receivables(versions: DataFrame, run_date: date) -> DataFrame:
    """Compute billed, paid and overdue amounts per booking. Overpaying one instalment does not offset another."""
    receipts = get_current_records(
        versions,
        "ReceiptAllocation__c",
        instalment_id=("InstallmentLine__c", "string"),
        applied=("AmountApplied__c", MONEY_TYPE),
        withdrawn=("Unapply__c", "boolean"),
    )
    payments = aggregate(
        receipts.where("withdrawn IS NOT TRUE"),
        ["instalment_id"],
        payment="sum(applied)",
    )
    instalments = get_current_records(
        versions,
        "InstallmentLines__c",
        sales_order_id=("SalesOrder__c", "string"),
        amount=("InstallmentAmount__c", MONEY_TYPE),
        due=("Due_Date__c", "date"),
    ).withColumnRenamed("record_id", "instalment_id")
    balances = instalments.join(payments, "instalment_id", "left").selectExpr(
        "*",
        "coalesce(amount, 0) - coalesce(payment, 0) AS shortfall",
        f"shortfall > 0 AND due < '{run_date}' AS late",
    )
    order_totals = aggregate(
        balances,
        ["sales_order_id"],
        instalment_count="count(*)",
        billed="sum(amount)",
        paid="sum(payment)",
        overdue="sum(IF(late, shortfall, 0))",
        late_since="min(IF(late, due, NULL))",
    )
    bookings = _get_active_bookings(versions, project=("ProjectName__c", "string"))
    return bookings.join(order_totals, "sales_order_id", "left").selectExpr(
        "sales_order_id",
        "project",
        "coalesce(instalment_count, 0) AS instalment_count",
        *(
            f"CAST(coalesce({name}, 0) AS {MONEY_TYPE}) AS {name}"
            for name in ("billed", "paid", "overdue")
        ),
        f"bigint(datediff('{run_date}', late_since)) AS days_overdue",
    )


def build_team_rollup(versions: DataFrame) -> DataFrame:
    """Roll up team size and bookings for each user, including all direct and indirect reports.

    An unknown or self-referencing manager id is treated as null.
    """
    users = get_current_records(
        versions, "User", manager=("ManagerId", "string")
    ).withColumnRenamed("record_id", "node")
    bookings = _get_active_bookings(
        versions, node=("OwnerId", "string"), price=("SellingPrice__c", MONEY_TYPE)
    )
    owner_totals = aggregate(
        bookings, ["node"], orders="count(*)", cents="bigint(sum(price) * 100)"
    )
    manager_lookup = users.selectExpr("node AS manager", "node AS parent")
    nodes = lookup(
        users.join(owner_totals, "node", "left"), manager_lookup, ["manager"]
    ).selectExpr(
        "node",
        "nullif(parent, node) AS parent",
        "1L AS team_size",
        "coalesce(orders, 0) AS team_orders",
        "coalesce(cents, 0) AS cents",
    )
    return roll_up_hierarchy(nodes, ["team_size", "team_orders", "cents"]).selectExpr(
        "node AS user_id",
        "root AS top_user_id",
        "int(depth) AS depth",
        "team_size",
        "team_orders",
        f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS team_value",
    )


def _get_active_bookings(versions: DataFrame, **fields: tuple[str, str]) -> DataFrame:
    bookings = get_current_records(
        versions, "SalesOrder__c", status=("Status__c", "string"), **fields
    )
    return bookings.where("status IS DISTINCT FROM 'Cancelled'").withColumnRenamed(
        "record_id", "sales_order_id"
    )
