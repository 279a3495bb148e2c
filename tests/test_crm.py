"""Tests for CRM sync, CRM reports and the lead scoring model."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.crm import lead_model, records, reports, sync
from tests.support import (
    at,
    make_crm_version,
    populate_lake,
    collect_rows,
    stopping_before_write_to,
)

FIRST_RUN = at("2024-12-01")
SECOND_RUN = at("2025-01-05")


@pytest.mark.parametrize("keep_versions", [False, True])
def test_sync_loads_new_and_modified_records_and_recovers_from_failure(
    lake, warehouse, keep_versions
):
    populate_lake(
        lake,
        crm_records=[
            make_crm_version(
                "Lead", "ancient", "2018-01-01", "2018-01-01", "2018-01-01"
            ),
            make_crm_version(
                "Lead",
                "quiet",
                "2023-01-01",
                "2023-01-01",
                "2023-01-01",
                Name="q",
                attributes={"x": 1},
            ),
            make_crm_version(
                "Lead", "busy", "2024-01-01", "2024-01-01", "2024-01-01", Name="old"
            ),
            make_crm_version(
                "Lead",
                "busy",
                "2024-01-01",
                "2024-12-20",
                "2024-12-20",
                Name="new",
                Score__c=5,
            ),
            make_crm_version(
                "Lead",
                "busy",
                "2024-01-01",
                "2025-02-01",
                "2025-02-01",
                Name="not yet seen",
            ),
            make_crm_version(
                "Note", "edited", "2024-01-01", "2024-01-01", Name="first"
            ),
            make_crm_version(
                "Note", "edited", "2024-01-01", "2024-12-20", Name="unnoticed"
            ),
            make_crm_version("Note", "newest", "2024-06-01", "2024-06-01"),
        ],
    )
    sync.sync_objects(lake, warehouse, run_at=FIRST_RUN)
    with stopping_before_write_to("marks_crm"):
        sync.sync_objects(
            lake, warehouse, run_at=SECOND_RUN, keep_versions=keep_versions
        )
    leads, notes = sync.sync_objects(
        lake, warehouse, run_at=SECOND_RUN, keep_versions=keep_versions
    )
    assert collect_rows(leads, "record_id", "name", "score__c", "inserted_at") == [
        ("busy", "new", "5", SECOND_RUN),
        *([("busy", "old", None, FIRST_RUN)] if keep_versions else []),
        ("quiet", "q", None, FIRST_RUN),
    ]
    assert "attributes" not in leads.schema().names
    assert collect_rows(notes, "record_id", "name") == [
        ("edited", "first"),
        ("newest", None),
    ]


def test_watermarks_are_logged_and_applied_for_many_objects(
    lake, warehouse, monkeypatch
):
    object_names = sorted(f"Object{i}" for i in range(150))
    populate_lake(
        lake,
        crm_records=[
            make_crm_version(name, "a", "2024-01-01", "2024-01-01", "2024-01-01")
            for name in object_names
        ],
    )
    # Stub out the writes, since writing 150 tables would only slow the test down.
    monkeypatch.setattr(
        sync, "run_together", lambda spark, writes: [write.args[0] for write in writes]
    )
    assert sync.sync_objects(lake, warehouse, run_at=FIRST_RUN) == object_names
    assert sync.sync_objects(lake, warehouse, run_at=SECOND_RUN) == object_names
    assert warehouse.table("marks_crm").read().count() == 2 * 2 * 150


def test_keyset_pagination_does_not_skip_or_duplicate_records_with_tied_timestamps(
    lake,
):
    tied_records = [
        make_crm_version("Lead", record_id, "2024-01-01", "2024-01-01")
        for record_id in "cabBa"
    ]
    populate_lake(
        lake,
        crm_records=[
            *tied_records,
            make_crm_version("Lead", "early", "2023-12-31", "2024-01-01"),
        ],
    )
    pages_df = records.paginate_by_keyset(
        lake.table("crm_records"), at("2024-01-01"), page_size=3
    )
    actual = collect_rows(pages_df, "page_no", "position_in_page", "record_id")
    assert actual == [(1, 1, "B"), (1, 2, "a"), (1, 3, "b"), (2, 1, "c")]


def test_overpayment_does_not_offset_other_instalments(lake):
    def make_record(object_name, record_id, **body):
        return make_crm_version(
            f"{object_name}__c", record_id, "2024-01-01", "2024-01-01", **body
        )

    instalment_fields = {"SalesOrder__c": "booking", "InstallmentAmount__c": 100.10}
    populate_lake(
        lake,
        crm_records=[
            make_record("SalesOrder", "booking"),
            make_record("SalesOrder", "empty", Status__c="cancelled"),
            make_record("SalesOrder", "gone", Status__c="Cancelled"),
            make_record(
                "InstallmentLines",
                "overpaid",
                Due_Date__c="2024-06-01",
                **instalment_fields,
            ),
            make_record(
                "InstallmentLines",
                "late",
                Due_Date__c="2025-01-01",
                **instalment_fields,
            ),
            make_record(
                "InstallmentLines",
                "due today",
                Due_Date__c="2025-01-05",
                **instalment_fields,
            ),
            make_record(
                "ReceiptAllocation",
                "1",
                InstallmentLine__c="overpaid",
                AmountApplied__c=500,
            ),
            make_record(
                "ReceiptAllocation",
                "2",
                InstallmentLine__c="late",
                AmountApplied__c="0.10",
            ),
            make_record(
                "ReceiptAllocation",
                "3",
                InstallmentLine__c="late",
                AmountApplied__c=100,
                Unapply__c=True,
            ),
        ],
    )
    assert collect_rows(
        reports.compute_receivables(lake.table("crm_records"), date(2025, 1, 5))
    ) == [
        (
            "booking",
            None,
            3,
            Decimal("300.30"),
            Decimal("500.10"),
            Decimal("100.00"),
            4,
        ),
        ("empty", None, 0, 0, 0, 0, None),
    ]


def test_lead_model_ranks_holdout_leads_without_label_leakage(lake, warehouse):
    rng = random.Random(6)
    conversion_rates = {"Referral": 0.8, "Web": 0.3, None: 0.05}

    def make_lead(lead_id, created_at, converted=None):
        source = rng.choice(list(conversion_rates))
        is_converted = (
            rng.random() < conversion_rates[source] if converted is None else converted
        )
        return make_crm_version(
            "Lead",
            f"{lead_id:04}",
            created_at,
            created_at,
            LeadSource=source,
            IsConverted=is_converted,
        )

    unseen_source_lead = make_crm_version(
        "Lead", "0999", "2024-12-01", "2024-12-01", LeadSource="Pigeon"
    )
    populate_lake(
        lake,
        crm_records=[
            *(
                make_lead(i, "2024-01-01" if i < 400 else "2024-12-01")
                for i in range(600)
            ),
            unseen_source_lead,
        ],
    )
    scores, metrics = lead_model.score_leads(
        lake, warehouse, holdout_from=date(2024, 10, 1)
    )
    initial_scores = collect_rows(scores)
    assert len(initial_scores) == 601 and all(
        0 < score < 1 for *_, score in initial_scores
    )
    assert len({score for *_, score in initial_scores}) == len(conversion_rates) + 1
    ((row_count, auc),) = collect_rows(metrics, "row_count", "auc")
    assert row_count == 201 and auc > 0.8

    populate_lake(
        lake,
        crm_records=[
            make_lead(i, "2024-12-01", converted=True) for i in range(1000, 1500)
        ],
    )
    lead_model.score_leads(lake, warehouse, holdout_from=date(2024, 10, 1))
    assert collect_rows(scores)[:601] == initial_scores
