"""Fixed schemas of the crowdfunding tables.

Money is an exact decimal so that sums never drift, zips are text so that
leading zeros survive, and the donation time carries no time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(12, 2)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


PROJECTS = _struct(
    ("project_id", StringType()),
    ("school_id", StringType()),
    ("teacher_id", StringType()),
    ("teacher_project_posted_sequence", IntegerType()),
    ("project_type", StringType()),
    ("project_title", StringType()),
    ("project_essay", StringType()),
    ("project_short_description", StringType()),
    ("project_need_statement", StringType()),
    ("project_subject_category_tree", StringType()),
    ("project_subject_subcategory_tree", StringType()),
    ("project_grade_level_category", StringType()),
    ("project_resource_category", StringType()),
    ("project_cost", MONEY),
    ("project_posted_date", DateType()),
    ("project_expiration_date", DateType()),
    ("project_current_status", StringType()),
    ("project_fully_funded_date", DateType()),
)

DONATIONS = _struct(
    ("project_id", StringType()),
    ("donation_id", StringType()),
    ("donor_id", StringType()),
    ("donation_included_optional_donation", BooleanType()),
    ("donation_amount", MONEY),
    ("donor_cart_sequence", IntegerType()),
    ("donation_received_date", TimestampNTZType()),
)

SCHOOLS = _struct(
    ("school_id", StringType()),
    ("school_name", StringType()),
    ("school_metro_type", StringType()),
    ("school_percentage_free_lunch", IntegerType()),
    ("school_state", StringType()),
    ("school_zip", StringType()),
    ("school_city", StringType()),
    ("school_county", StringType()),
    ("school_district", StringType()),
)

TEACHERS = _struct(
    ("teacher_id", StringType()),
    ("teacher_prefix", StringType()),
    ("teacher_first_project_posted_date", DateType()),
)

DONORS = _struct(
    ("donor_id", StringType()),
    ("donor_city", StringType()),
    ("donor_state", StringType()),
    ("donor_is_teacher", StringType()),
    ("donor_zip", StringType()),
)

RESOURCES = _struct(
    ("project_id", StringType()),
    ("resource_item_name", StringType()),
    ("resource_quantity", QUANTITY),
    ("resource_unit_price", MONEY),
    ("resource_vendor_name", StringType()),
)

PROJECT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("school_id", StringType()),
    ("teacher_id", StringType()),
    ("proj_type", StringType()),
    ("proj_essay", StringType()),
    ("proj_title", StringType()),
    ("proj_short_description", StringType()),
    ("proj_need_stat", StringType()),
    ("proj_category", StringType()),
    ("proj_sub_categ", StringType()),
    ("proj_grade_level", StringType()),
    ("proj_resource", StringType()),
    ("proj_cost", StringType()),
    ("proj_exp_date", StringType()),
)

DONATION_REQUESTS = _struct(
    ("request_id", LongType()),
    ("sent_at", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
    ("donor", StringType()),
    ("donor_opt", StringType()),
    ("amount", StringType()),
    ("cart_seq", StringType()),
    ("project_id", StringType()),
)

PREFIX_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("teacher_id", StringType()),
    ("prefix", StringType()),
)

EXPORT_LINES = _struct(
    ("file_name", StringType()),
    ("line_number", LongType()),
    ("line", StringType()),
)

# The six tables of the crowdfunding data set, then the raw inputs.
DOMAIN_TABLES = ("projects", "donations", "schools", "teachers", "donors", "resources")

SCHEMAS = {
    "projects": PROJECTS,
    "donations": DONATIONS,
    "schools": SCHOOLS,
    "teachers": TEACHERS,
    "donors": DONORS,
    "resources": RESOURCES,
    "project_requests": PROJECT_REQUESTS,
    "donation_requests": DONATION_REQUESTS,
    "prefix_requests": PREFIX_REQUESTS,
    "export_lines": EXPORT_LINES,
    "later_export_lines": EXPORT_LINES,
}

# Id column of each table; resources has none.
ID_COLUMNS = {
    "projects": "project_id",
    "donations": "donation_id",
    "schools": "school_id",
    "teachers": "teacher_id",
    "donors": "donor_id",
    "resources": None,
}
