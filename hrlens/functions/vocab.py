"""Vocabularies, bands and orders used by the cleaning rules.

Every mapping is data, so a caller can extend or replace it. Keys of a
vocabulary are the canonical labels; values are the lower-cased spellings
(after trimming) that map to the label. A label always matches itself when it
is listed among its own spellings.
"""

from __future__ import annotations

# Country spellings (lower-cased, trimmed) and the country name they stand for.
COUNTRY = {
    "United States": ("us", "usa", "united states"),
    "United Kingdom": ("uk", "united kingdom"),
    "Germany": ("de",),
    "Australia": ("au",),
    "Canada": ("ca",),
}

# Department names kept fully upper-case instead of title-cased.
DEPARTMENT_ACRONYMS = ("HR", "IT")

EXEMPT_FLAG = {"Y": ("y",), "N": ("n",)}

EMPLOYMENT_STATUS = {"Active": ("active",), "Terminated": ("terminated",)}

TERMINATION_TYPE = {
    "Voluntary": ("voluntary",),
    "Involuntary": ("involuntary",),
    "Other": ("other",),
}

EVENT_TYPE = {
    "Hire": ("hire",),
    "Termination": ("termination", "term"),
    "Promotion": ("promotion",),
    "Transfer": ("transfer",),
}

REQ_STATUS = {"Open": ("open",), "Closed": ("closed",), "Cancelled": ("cancelled",)}

HEADCOUNT_TYPE = {"Backfill": ("backfill",), "New": ("new",)}

SOURCE = {
    "LinkedIn": ("linkedin", "linked in"),
    "Indeed": ("indeed",),
    "Employee Referral": ("referral", "employee referral"),
    "Company Site": ("company site", "career site", "company careers"),
    "Agency": ("agency", "recruiting agency"),
}

# Furthest stage recorded on an application.
CURRENT_STAGE = {
    "Application": ("application", "applied"),
    "Phone Screen": ("phone_screen", "phone screen", "screen"),
    "Interview": ("interview", "onsite", "panel interview"),
    "Final Interview": ("final interview", "final_interview"),
    "Offer": ("offer",),
}

FINAL_OUTCOME = {
    "Hired": ("hired",),
    "Rejected": ("rejected",),
    "Withdrawn": ("withdrawn",),
    "In Process": ("in process", "in_process", "inprocess"),
}

# Stage names on stage events; hiring-manager interviews count as interviews.
STAGE_NAME = {
    "Application": ("application", "applied"),
    "Phone Screen": ("phone_screen", "phone screen", "screen"),
    "Interview": (
        "interview",
        "onsite",
        "panel interview",
        "hm interview",
        "hiring manager interview",
    ),
    "Final Interview": ("final interview", "final_interview"),
    "Offer": ("offer", "offer stage"),
    "Hired": ("hired",),
}

STAGE_STATUS = {
    "Passed": ("passed", "pass"),
    "Failed": ("failed", "fail", "rejected"),
    "Withdrew": ("withdrew", "withdrawn"),
}

# Funnel position of each stage; any other stage (or none) is UNKNOWN_STAGE_ORDER.
STAGE_ORDER = {
    "Application": 1,
    "Phone Screen": 2,
    "Interview": 3,
    "Final Interview": 4,
    "Offer": 5,
    "Hired": 6,
}
UNKNOWN_STAGE_ORDER = 99

# Tenure bands in whole months: (label, lowest, highest); None means open-ended.
TENURE_BANDS = (
    ("0-6 months", 0, 6),
    ("7-12 months", 7, 12),
    ("13-24 months", 13, 24),
    ("25-36 months", 25, 36),
    ("37+ months", 37, None),
)

# Requisition age bands in days.
AGE_BUCKETS = (
    ("0-30", 0, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("90+", 91, None),
)

UNKNOWN_BAND = "Unknown"

# Accepted date layouts, tried in this order; yy means 20yy.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yy", "MM/dd/yy")

# Text that stands for a missing date.
DATE_SENTINELS = ("NULL",)

# Allowed values checked by the domain checks.
ALLOWED_REGIONS = ("NA", "EMEA", "APAC")
ALLOWED_JOB_LEVELS = ("L1", "L2", "L3", "L4", "L5", "L6", "L7")
ALLOWED_EXEMPT_FLAGS = ("Y", "N")


def all_spellings(vocab: dict) -> tuple:
    """Every recognised spelling of a vocabulary, flattened."""
    return tuple(s for spellings in vocab.values() for s in spellings)
