"""Clean tables on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from hrlens.plans.clean import clean_applications, clean_requisitions, clean_stage_events

D = dt.date


def test_requisition_close_date_repair_and_time_to_fill(spark):
    # Made-up requisitions: same-day close, close before open, missing open, unknown status.
    raw = spark.createDataFrame(
        [
            ("REQ-1 ", "3", "100", "7", "2024-01-10", "2024-01-10", None, "Closed", "new", "", None),
            ("REQ-2", "3.0", " 100 ", "x", "2024-01-31", "1/5/24", "", "closed", "BACKFILL", "E1", "E2"),
            ("REQ-3", "", None, "7", "NULL", "2024-02-01", None, "canceled", "new hire", None, " "),
        ],
        "req_id string, department_id string, location_id string, job_id string, opened_date string, "
        "closed_date string, target_start_date string, req_status string, headcount_type string, "
        "hiring_manager_id string, recruiter_id string",
    )
    rows = [r.asDict() for r in clean_requisitions(raw).collect()]
    assert rows[0]["req_id"] == "REQ-1" and rows[0]["time_to_fill_days"] == 0 and rows[0]["closed_month"] == D(2024, 1, 1)
    assert rows[1]["department_id"] == 3 and rows[1]["location_id"] == 100 and rows[1]["job_id"] is None
    assert rows[1]["closed_date"] is None and rows[1]["closed_month"] is None and rows[1]["time_to_fill_days"] is None
    assert rows[1]["headcount_type_clean"] == "Backfill" and rows[1]["hiring_manager_id"] == "E1"
    assert rows[2]["opened_date"] is None and rows[2]["closed_date"] == D(2024, 2, 1)
    assert rows[2]["req_status_clean"] is None and rows[2]["is_open_flag"] == 0 and rows[2]["recruiter_id"] is None


def test_application_flags_and_durations(spark):
    # Made-up applications: an offer before the application and an unknown outcome.
    raw = spark.createDataFrame(
        [
            ("A1", "C1", "R1", "2024-01-12", "2024-02-10", "2024-02-12", None, "linked in", "onsite", "HIRED"),
            ("A2", "C2", "R1", "2024-01-15", "2024-01-01", None, "", "job_fair", "hm interview", "Offer Declined"),
            ("A3", None, None, None, None, None, None, None, None, " "),
        ],
        "candidate_app_id string, candidate_id string, req_id string, application_date string, offer_date string, "
        "accept_date string, rejection_date string, source string, current_stage string, final_outcome string",
    )
    rows = [r.asDict() for r in clean_applications(raw).collect()]
    assert (rows[0]["is_hired_flag"], rows[0]["has_offer_flag"], rows[0]["has_accept_flag"]) == (1, 1, 1)
    assert (rows[0]["days_app_to_offer"], rows[0]["days_offer_to_accept"]) == (29, 2)
    assert rows[0]["source_clean"] == "LinkedIn" and rows[0]["current_stage_clean"] == "Interview"
    assert rows[1]["days_app_to_offer"] is None and rows[1]["final_outcome_clean"] == "Offer Declined"
    assert rows[1]["source_clean"] == "Job_fair" and rows[1]["current_stage_clean"] == "Hm Interview"
    assert rows[2]["final_outcome_clean"] is None and rows[2]["source_clean"] is None


def test_stage_order_and_status(spark):
    # Made-up stage events: a known stage, a blank one and an unknown stage with an impossible date.
    raw = spark.createDataFrame(
        [("S1", "A1", "offer stage", "4/5/24", "pass"), ("S2", "A1", None, "", ""), ("S3", "A2", "background_check", "2024-13-01", "On hold")],
        "stage_event_id string, candidate_app_id string, stage_name string, stage_date string, stage_status string",
    )
    rows = [r.asDict() for r in clean_stage_events(raw).collect()]
    assert (rows[0]["stage_name_clean"], rows[0]["stage_order"], rows[0]["stage_status_clean"]) == ("Offer", 5, "Passed")
    assert rows[0]["stage_month"] == D(2024, 4, 1)
    assert (rows[1]["stage_name_clean"], rows[1]["stage_order"], rows[1]["stage_status_clean"]) == (None, 99, None)
    assert (rows[2]["stage_name_clean"], rows[2]["stage_date"], rows[2]["stage_status_clean"]) == ("Background Check", None, "On Hold")
