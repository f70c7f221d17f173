-- Rows breaking each date-order or outcome rule (DuckDB statement).
SELECT 'termination_before_hire_rows' AS rule_name, count(*) FILTER (WHERE termination_date < hire_date) AS violating_rows FROM clean_employee_snapshots
UNION ALL SELECT 'closed_or_cancelled_missing_closed_date_rows', count(*) FILTER (WHERE req_status_clean IN ('Closed', 'Cancelled') AND closed_date IS NULL) FROM clean_requisitions
UNION ALL SELECT 'open_with_closed_date_rows', count(*) FILTER (WHERE req_status_clean = 'Open' AND closed_date IS NOT NULL) FROM clean_requisitions
UNION ALL SELECT 'closed_before_opened_rows', count(*) FILTER (WHERE closed_date < opened_date) FROM clean_requisitions
UNION ALL SELECT 'offer_before_application_rows', count(*) FILTER (WHERE offer_date < application_date) FROM clean_applications
UNION ALL SELECT 'accept_before_offer_rows', count(*) FILTER (WHERE accept_date < offer_date) FROM clean_applications
UNION ALL SELECT 'rejection_before_application_rows', count(*) FILTER (WHERE rejection_date < application_date) FROM clean_applications
UNION ALL SELECT 'hired_without_accept_rows', count(*) FILTER (WHERE final_outcome_clean = 'Hired' AND accept_date IS NULL) FROM clean_applications
UNION ALL SELECT 'rejected_without_rejection_date_rows', count(*) FILTER (WHERE final_outcome_clean = 'Rejected' AND rejection_date IS NULL) FROM clean_applications
