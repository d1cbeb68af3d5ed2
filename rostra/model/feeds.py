"""Schemas for the three raw, unvalidated change feeds and the two admin request feeds.

``seq`` is the arrival order and the only non-nullable column. Rows with the same ``seq`` are
duplicate deliveries of the same record.
"""

from pyspark.sql.types import DecimalType, TimestampNTZType

from rostra.model.spec import FeedSpec, Field, ChangeKind
from rostra.model.tables import (
    ALLOCATION,
    ALLOCATION_RULE,
    COEFFICIENT_COLUMNS,
    COURSE_INSTANCE,
    COURSE_LAYOUT,
    COURSE_LAYOUT_VERSION,
    DEPARTMENT,
    DERIVED_ACTIVITY_COEFFS,
    EMPLOYEE,
    EMPLOYEE_SALARY_HISTORY,
    ID,
    PERSON,
    PLANNED_ACTIVITY,
    STUDY_PERIOD,
    TEACHING_ACTIVITY,
    TEXT,
)


def _build_feed_spec(name: str, fields: list[Field], **kinds: ChangeKind) -> FeedSpec:
    nullable_fields = [
        Field("sent_at", TimestampNTZType()),
        Field("kind", TEXT),
        *fields,
    ]
    all_fields = (Field("seq", ID), *(field.optional() for field in nullable_fields))
    return FeedSpec(name, all_fields, keyed=False, kinds=kinds)


STAFF_CHANGE = _build_feed_spec(
    "staff_change",
    [
        EMPLOYEE["employee_id"],
        EMPLOYEE["employee_id"].named("new_employee_id"),
        *PERSON.fields,
        DEPARTMENT["department_name"],
        EMPLOYEE["job_title"],
        EMPLOYEE["skill_set"],
        EMPLOYEE["supervisor_id"],
        EMPLOYEE_SALARY_HISTORY["version_no"],
        EMPLOYEE_SALARY_HISTORY["salary_hour"].as_text(),
    ],
    department=ChangeKind(("department_name",)),
    hire=ChangeKind(
        (*PERSON.columns, "department_name", "job_title", "skill_set"),
        ("supervisor_id",),
    ),
    salary=ChangeKind(("employee_id", "version_no", "salary_hour")),
    appoint=ChangeKind(optional=("employee_id", "department_name")),
    transfer=ChangeKind(optional=("employee_id", "department_name")),
    leave=ChangeKind(optional=("employee_id",)),
    renumber=ChangeKind(optional=("employee_id", "new_employee_id")),
)

COURSE_CHANGE = _build_feed_spec(
    "course_change",
    [
        COURSE_LAYOUT["course_code"],
        COURSE_LAYOUT["course_code"].named("new_course_code"),
        COURSE_LAYOUT["course_name"],
        COURSE_LAYOUT_VERSION["version_no"],
        COURSE_LAYOUT_VERSION["hp"].as_text(),
        COURSE_LAYOUT_VERSION["min_students"],
        COURSE_LAYOUT_VERSION["max_students"],
        COURSE_INSTANCE["instance_id"],
        COURSE_INSTANCE["study_year"],
        COURSE_INSTANCE["study_period"],
        COURSE_INSTANCE["num_students"],
        TEACHING_ACTIVITY["activity_name"],
        PLANNED_ACTIVITY["planned_hours"].as_text(),
    ],
    layout=ChangeKind(
        (
            "course_code",
            "course_name",
            "version_no",
            "hp",
            "min_students",
            "max_students",
        )
    ),
    instance=ChangeKind(
        (
            "instance_id",
            "course_code",
            "version_no",
            "study_year",
            "study_period",
            "num_students",
        )
    ),
    plan=ChangeKind(("instance_id", "activity_name", "planned_hours")),
    replan=ChangeKind(optional=("instance_id", "activity_name", "planned_hours")),
    enrol=ChangeKind(optional=("instance_id", "num_students")),
    reschedule=ChangeKind(optional=("instance_id", "study_year", "study_period")),
    cancel=ChangeKind(optional=("instance_id",)),
    retire=ChangeKind(optional=("course_code", "version_no")),
    recode=ChangeKind(optional=("course_code", "new_course_code")),
)

_ALLOCATION_REQUEST_COLUMNS = (
    "employee_id",
    "course_instance_id",
    "activity_name",
    "salary_version_no",
)

ALLOCATION_REQUEST = _build_feed_spec(
    "allocation_request",
    [
        Field("batch_id", ID),
        ALLOCATION["employee_id"],
        ALLOCATION["course_instance_id"],
        TEACHING_ACTIVITY["activity_name"],
        EMPLOYEE_SALARY_HISTORY["version_no"].named("salary_version_no"),
        Field("hours_share", DecimalType(12, 4)),
        ALLOCATION["allocation_id"],
    ],
    share=ChangeKind((*_ALLOCATION_REQUEST_COLUMNS, "hours_share"), ("batch_id",)),
    derived=ChangeKind(_ALLOCATION_REQUEST_COLUMNS, ("batch_id",)),
    move=ChangeKind(
        optional=("batch_id", "employee_id", "course_instance_id", "allocation_id")
    ),
)

REGISTRY_CHANGE = _build_feed_spec(
    "registry_change",
    [
        DEPARTMENT["department_name"],
        DEPARTMENT["department_id"],
        DEPARTMENT["department_id"].named("new_department_id"),
        COURSE_LAYOUT["course_code"],
        COURSE_INSTANCE["instance_id"],
        COURSE_INSTANCE["instance_id"].named("new_instance_id"),
    ],
    close=ChangeKind(optional=("department_name",)),
    withdraw=ChangeKind(optional=("course_code",)),
    rekey_department=ChangeKind(optional=("department_id", "new_department_id")),
    rekey_instance=ChangeKind(optional=("instance_id", "new_instance_id")),
)

SETUP_CHANGE = _build_feed_spec(
    "setup_change",
    [
        TEACHING_ACTIVITY["activity_name"],
        TEACHING_ACTIVITY["factor"],
        Field("is_derived", TEACHING_ACTIVITY["is_derived"].type),
        *(DERIVED_ACTIVITY_COEFFS[name] for name in COEFFICIENT_COLUMNS),
        TEACHING_ACTIVITY["activity_id"],
        TEACHING_ACTIVITY["activity_id"].named("new_activity_id"),
        *ALLOCATION_RULE.fields,
        *(Field(name, TEXT) for name in ("list_name", "value", "new_value")),
        STUDY_PERIOD["quarter_num"],
    ],
    activity=ChangeKind(("activity_name", "factor"), ("is_derived",)),
    formula=ChangeKind(tuple(COEFFICIENT_COLUMNS), ("activity_name",)),
    drop_activity=ChangeKind(optional=("activity_name",)),
    revise=ChangeKind(
        optional=("activity_name", "factor", "is_derived", *COEFFICIENT_COLUMNS)
    ),
    rekey_activity=ChangeKind(optional=("activity_id", "new_activity_id")),
    limit=ChangeKind(tuple(ALLOCATION_RULE.columns)),
    add_value=ChangeKind(("list_name", "value"), ("quarter_num",)),
    rename_value=ChangeKind(("list_name", "value", "new_value")),
    drop_value=ChangeKind(("list_name", "value")),
)

FEEDS = {feed.name: feed for feed in (STAFF_CHANGE, COURSE_CHANGE, ALLOCATION_REQUEST)}
ALL_FEEDS = FEEDS | {feed.name: feed for feed in (REGISTRY_CHANGE, SETUP_CHANGE)}

# Change kinds are unique across feeds, so a kind identifies its feed.
FEED_BY_KIND = {kind: feed for feed in ALL_FEEDS.values() for kind in feed.kinds}
