"""Test data for a small faculty with hand-computed hours and costs. All people are fictional.

The data is supplied as feeds on top of a store containing only the teaching activities and the
workload limit.
"""

from decimal import Decimal

A, B, C = "2025-50001", "2025-50273", "2025-50413"

# Activity name -> factor (planned), or constant, per-credit and per-student hours (derived).
PLANNED_ACTIVITIES = {
    "Lecture": "3.6",
    "Lab": "2.4",
    "Tutorial": "2.4",
    "Seminar": "1.8",
    "Other": "1",
}
DERIVED_ACTIVITIES = {
    "Administration": ("28", "2", "0.2"),
    "Examination": ("32", "0", "0.725"),
}

# Employee ID -> department, followed by the hourly rate of each salary version.
STAFF = {
    1: ("Computer Science", "950"),
    2: ("Computer Science", "650", "700"),
    3: ("Computer Science", "550"),
    4: ("Mathematics", "900"),
    5: ("Mathematics", "620"),
    6: ("Computer Science", "350"),
}
MANAGERS = {"Computer Science": 1, "Mathematics": 4}

# Instance ID -> (course, layout version, credits, period, students, planned hours per activity).
INSTANCES = {
    A: ("DATA1", 1, "7.5", "P1", 180, (16, 24, 40, 40, 120)),
    B: ("DATA1", 2, "15", "P2", 200, (20, 40, 80, 80, 650)),
    C: ("MATH1", 1, "7.5", "P1", 150, (44, 0, 0, 64, 200)),
}

# (employee ID, instance ID, activity, salary version, share). Derived activities have no share.
REQUESTS = [
    (2, B, "Lecture", 2, "0.6"),
    (3, B, "Lecture", 1, "0.4"),
    (6, B, "Lab", 1, "1"),
    (2, B, "Tutorial", 2, "0.5"),
    (6, B, "Tutorial", 1, "0.5"),
    (5, B, "Seminar", 1, "1"),
    (3, B, "Other", 1, "1"),
    (3, B, "Administration", 1, None),
    (2, B, "Examination", 2, None),
    (4, C, "Lecture", 1, "1"),
    (5, C, "Seminar", 1, "1"),
    (3, C, "Other", 1, "1"),
    (3, C, "Administration", 1, None),
    (4, C, "Examination", 1, None),
    (1, A, "Lecture", 1, "1"),
    (6, A, "Lab", 1, "1"),
    (2, A, "Tutorial", 1, "1"),
    (5, A, "Seminar", 1, "1"),
    (3, A, "Other", 1, "1"),
    (3, A, "Administration", 1, None),
    (1, A, "Examination", 1, None),
]


def feed(rows):
    return [{"seq": seq} | row for seq, row in enumerate(rows, 1)]


def request(employee_id, instance_id, activity, salary_version=1, share="1"):
    return {
        "kind": "share" if share else "derived",
        "employee_id": employee_id,
        "course_instance_id": instance_id,
        "activity_name": activity,
        "salary_version_no": salary_version,
        "hours_share": share and Decimal(share),
    }


def build_initial_tables():
    activities = [
        {"activity_name": name, "factor": Decimal(factor), "is_derived": False}
        for name, factor in PLANNED_ACTIVITIES.items()
    ] + [
        {"activity_name": name, "factor": Decimal(1), "is_derived": True}
        | dict(
            zip(
                ["const_hours", "hp_coeff", "students_coeff"],
                map(Decimal, coefficients),
            )
        )
        for name, coefficients in DERIVED_ACTIVITIES.items()
    ]
    return {
        "teaching_activity": [
            row | {"activity_id": n} for n, row in enumerate(activities, 1)
        ],
        "allocation_rule": [{"max_instances_per_period": 4}],
        "staff_change": feed(_generate_staff_changes()),
        "course_change": feed(_generate_course_changes()),
        "allocation_request": feed(request(*row) for row in REQUESTS),
    }


def _generate_staff_changes():
    for name, manager_id in MANAGERS.items():
        yield {"kind": "department", "department_name": name}
        yield {"kind": "appoint", "department_name": name, "employee_id": manager_id}
    for employee_id, (department, *hourly_rates) in STAFF.items():
        text_columns = [
            "personal_number",
            "first_name",
            "last_name",
            "email",
            "phone_number",
            "address",
        ]
        hire = {"kind": "hire", "department_name": department, "job_title": "Lärare"}
        yield hire | dict.fromkeys(
            [*text_columns, "skill_set"], f"Exämple {employee_id}"
        )
        for version, rate in enumerate(hourly_rates, 1):
            yield {
                "kind": "salary",
                "employee_id": employee_id,
                "version_no": version,
                "salary_hour": rate,
            }


def _generate_course_changes():
    for instance_id, (
        course,
        version,
        hp,
        period,
        num_students,
        planned_hours,
    ) in INSTANCES.items():
        layout = {
            "course_code": course,
            "version_no": version,
            "course_name": course.title(),
        }
        yield layout | {
            "kind": "layout",
            "hp": hp,
            "min_students": 50,
            "max_students": 250,
        }
        instance = {
            "instance_id": instance_id,
            "study_year": 2025,
            "study_period": period,
        }
        yield layout | instance | {"kind": "instance", "num_students": num_students}
        for activity, hours in zip(PLANNED_ACTIVITIES, planned_hours):
            yield instance | {
                "kind": "plan",
                "activity_name": activity,
                "planned_hours": str(hours),
            }
