"""Code lists from the policy warehouse and the claims system, and their report labels.

Codes are matched exactly, including case and whitespace.
"""

# Exhibit coverages, in column order. OTHER is the total minus all other coverages.
COVERAGES = ("BI", "PIP", "PD", "COLL", "COMP", "UM", "OTHER")
OTHER = "OTHER"
TOTAL = "TOTAL"

# Warehouse coverage codes that make up each premium bucket.
PREMIUM_BUCKETS = {
    "BI": ("BI",),
    "PD": ("PD",),
    "COLL": ("COLL",),
    "COMP": ("COMP",),
    "PIP": (
        "MP",
        "MB",
        "ILB",
        "ADB",
        "FEB",
        "CFPB",
        "EMB",
        "PIP",
        "EXTRA_PIP",
        "EMP",
        "OBEL",
    ),
    "UM": ("UM", "UIM", "UMUIM", "UMPD", "SUMUIM", "SUM_CSL"),
}

# Fees and packages excluded from a vehicle's total premium.
NON_PREMIUM_CODES = (
    "NCR_ALA",
    "LOAN_ALA",
    "YANKEE_FEE",
    "PREM_PAK",
    "ACC_FORG",
    "PREF_PAK",
)

# Order in which buckets are subtracted from the annual total. It affects rounding at half-dollar boundaries.
RESIDUAL_ORDER = ("BI", "PD", "PIP", "COMP", "COLL", "UM")

# Policy statuses that provide coverage, and those that never did or no longer do.
COVERED_STATUSES = ("ACTIVE", "EXPIRED")
UNCOVERED_STATUSES = ("CANCELLED", "QUOTE")

# Companies whose claims are in scope.
CLAIM_COMPANIES = ("ALN_HPCIC", "ALN_PIC", "ALN_PSIA", "PSIA", "ALN_TEACH")

# Rules mapping a reserve record to a coverage, as (column, codes, coverage). The first match wins.
CLAIM_RULES = (
    ("peril_desc", ("BI",), "BI"),
    ("peril_desc", ("PD",), "PD"),
    ("peril_desc", ("PIP",), "PIP"),
    ("cvg_cd", ("COLL",), "COLL"),
    ("cvg_cd", ("COMP",), "COMP"),
    ("peril_desc", ("UMBI", "UMPD"), "UM"),
    ("cvg_cd", ("RENTAL", "TOWING"), "OTHER"),
)
UNMAPPED_COVERAGE = "OPTIONFRILLS"

# Bodily-injury limits in each band, from low to high.
LIMIT_BANDS = {
    "Low": (
        "10000",
        "15,000/30,000",
        "20,000/40,000",
        "25,000/50,000",
        "35,000/70,000",
        "No limit",
    ),
    "Medium": ("100,000 CSL", "35,000/80,000", "50,000/100,000"),
    "High": ("100,000/300,000", "300,000 CSL"),
    "Very High": ("250,000/500,000", "500,000/500,000", "500,000 CSL"),
}

# Prior-limit classes and driving-experience groups in the same bands.
PRIOR_LIMIT_BANDS = {
    "Low": ("Low",),
    "Medium": ("MED",),
    "High": ("High",),
    "Very High": ("VeryHigh",),
}
EXPERIENCE_BANDS = {
    "Low": ("L",),
    "Medium": ("M",),
    "High": ("H",),
    "Very High": ("VH",),
}

# Report label for each band. The letter prefix sorts the best band first.
BAND_LABELS = {
    "Low": "D Low",
    "Medium": "C Medium",
    "High": "B High",
    "Very High": "A Very High",
}

# Discount class of each companion home policy.
COMPANION_CLASSES = {
    "A Companion Home": ("HO_1", "CONDO_1"),
    "B Superpreferred Home": ("HO_2", "CONDO_2"),
    "C Preferred Home": ("HO_3", "CONDO_3"),
    "D Home": ("HO_4", "CONDO_4"),
    "E Companion Renter": ("RNTL_1",),
    "F Renter Endorsement": ("RNTL_5",),
    "G Other Renter": ("RNTL_2", "RNTL_3"),
}
NO_COMPANION = "H NO discount"

# Home code prefixes for homeowners, and vehicle mix prefixes for single-car policies.
HOMEOWNER_PREFIXES = ("HO", "CONDO")
SINGLE_CAR_PREFIXES = ("DV1",)

# The sales source that reports show in place of an agency.
DIRECT_SALES = "eSales"

# Default stacking class for vehicles with no known stacking option.
NO_STACKING = "No Coverage"
