"""Random campus test data with low key cardinality, so that changes frequently conflict.

All people, addresses and malformed values are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

LARGE_ID = 2**40
UNPARSEABLE_NUMBERS = [
    "",
    " ",
    "12,5",
    "1e2",
    "NaN",
    "１２",
    ".5",
    "5.",
    "+5",
    "7.5\n",
    " 7",
    "--1",
]
OVERSIZED_NUMBER = "9" * 45
BOUNDARY_NUMBERS = [
    "0",
    "-0.004",
    "0.005",
    "0.04",
    "-3",
    "999.95",
    "99999999.995",
    OVERSIZED_NUMBER,
    f"-{OVERSIZED_NUMBER}",
]
ACTIVITIES = [
    (1, "Talk", "3.25", False, None, None, None),
    (2, "lab", "2.15", False, None, None, None),
    (3, "Étude", "0.05", False, "4", "0.25", "0.03"),
    (4, "Defence", "1.45", True, None, "1", "1"),
    (5, "Marking", "1.30", True, "18", "0.5", "0.615"),
    (LARGE_ID, "Feedback", "0.90", True, "-4.25", "0.3125", "0.0875"),
]


def campus(seed, size=1, limits=(3, 2)):
    """Generate all base tables and change feeds as lists of dicts, keyed by table name."""
    generator = _CampusGenerator(seed, size)
    rules = [{"max_instances_per_period": limit} for limit in limits]
    return (
        generator.stored()
        | generator.feeds()
        | generator.request_lists()
        | {"allocation_rule": rules}
    )


class _CampusGenerator(Random):
    def __init__(self, seed, size):
        super().__init__(seed)
        self.size = size
        self.people = [*range(1, 40 * size), -7, LARGE_ID]
        self.departments = ["", "Música", "Música", "music", "music "]
        self.courses = ["ZX9000", "", "😀" * 16, *(f"C|{n}" for n in range(5 * size))]
        self.instances = ["", "😀", "￿", *(f"i:{n}" for n in range(30 * size))]

    def amount(self, upper_bound):
        return Decimal(self.randrange(upper_bound * 100)) / 100

    def person(self):
        return self.choice(
            [1, 1, self.choice([990, 991]), *self.choices(self.people, k=12)]
        )

    def teachers(self, count):
        """Sample teacher ids from only half of the employees, so that others can be deleted."""
        return self.choices([1] * 4 * self.size + self.people[::2] + [990], k=count)

    def instance(self, new=0):
        if self.random() < new:
            return f"new{self.randrange(10 * self.size)}"
        return self.choice([*self.instances, "lost"])

    def course(self):
        return self.choice([*self.courses, "ZX9000", "N1", "N2", "N3", "x" * 17])

    def term(self):
        year, period = self.choices(
            [(2025, "P1"), (2025, "P2"), (2026, "P1"), (2022, "P4")]
        )[0]
        return {"study_year": year, "study_period": period}

    def typed(self):
        if self.random() < 0.2:
            return self.choice(UNPARSEABLE_NUMBERS + BOUNDARY_NUMBERS)
        return self.choice(["{}", " {} ", "00{}"]).format(
            f"{self.randrange(1, 40000) / 1000:.3f}"
        )

    def personal_data(self, personal_number, email_user):
        return {
            "personal_number": f"P{personal_number}",
            "first_name": self.choice(["Åsa", "", " Bo"]),
            "last_name": "Example",
            "email": f"{email_user}@campus.example",
            "phone_number": "000",
            "address": 'Nowhere "1"\nBack door',
            "job_title": self.choice(["Tutor", "tutor", "Chargé"]),
            "skill_set": ", ".join(
                self.sample(["optics", "Lab", "ethics"], self.randrange(3))
            ),
        }

    def stored(self):
        salaries = [
            {
                "employee_id": employee_id,
                "version_no": version,
                "salary_hour": self.amount(900),
            }
            for employee_id in [*self.people, 990]
            for version in self.sample([1, 2, 4], self.choice([0, 2, 3, 3]))
        ]
        layouts = [
            {
                "course_code": code,
                "course_name": f"Course {code}",
                "version_no": version,
                "hp": self.choice([Decimal("7.5"), Decimal("15.0"), Decimal("0.1")]),
                "min_students": self.randrange(-1, 30),
                "max_students": self.randrange(20, 70),
            }
            for code in self.courses
            for version in self.sample([1, 2, 3, 5], self.choice([3, 4, 4]))
        ]
        activity_ids = [activity[0] for activity in ACTIVITIES] + [99]
        plans = [
            {
                "course_instance_id": instance_id,
                "activity_id": activity_id,
                "planned_hours": self.hours(),
            }
            for instance_id in [*self.instances, "lost"]
            for activity_id in self.sample(activity_ids, self.choice([0, 4, 6]))
        ]
        allocation_keys = dict.fromkeys(
            (employee_id, self.instance(), self.choice(activity_ids))
            for employee_id in self.teachers(110 * self.size)
        )
        allocations = [
            {
                "employee_id": employee_id,
                "course_instance_id": instance_id,
                "activity_id": activity_id,
                "salary_version_id": LARGE_ID
                + 3 * self.randrange(-1, len(salaries) // 8),
                "allocated_hours": self.hours(),
            }
            for employee_id, instance_id, activity_id in allocation_keys
        ]
        self.allocation_count = len(allocations)
        return {
            "department": [
                {
                    "department_id": department_id,
                    "department_name": name,
                    "manager_employee_id": self.choice([None, 990, *self.people[-6:]]),
                }
                for department_id, name in enumerate(self.departments)
            ],
            "employee": [
                {
                    "employee_id": employee_id,
                    **self.personal_data(employee_id, employee_id // 2),
                    "department_id": self.choice([0, 0, 1, 1, 2, 3, 77]),
                    "supervisor_id": self.choice(
                        [None, employee_id, *(self.person() for _ in range(9))]
                    ),
                }
                for employee_id in self.people
            ],
            "employee_salary_history": self.numbered(salaries, "salary_version_id"),
            "course_layout_version": self.numbered(layouts, "layout_version_id"),
            "course_instance": [
                {
                    "instance_id": instance_id,
                    "course_code": self.choice(
                        [*self.courses, "ZX9000", "ZX9000", "gone"]
                    ),
                    "layout_version_no": self.choice([1, 1, 2, 3]),
                    **self.term(),
                    "num_students": self.choice(
                        [0, self.randrange(90), self.randrange(90)]
                    ),
                }
                for instance_id in self.instances
            ],
            "teaching_activity": [
                {
                    "activity_id": activity_id,
                    "activity_name": name,
                    "factor": Decimal(factor),
                }
                | {"is_derived": is_derived}
                | {
                    column: value and Decimal(value)
                    for column, value in zip(
                        ["const_hours", "hp_coeff", "students_coeff"], coefficients
                    )
                }
                for activity_id, name, factor, is_derived, *coefficients in ACTIVITIES
            ],
            "planned_activity": self.numbered(plans, "planned_activity_id"),
            "allocation": self.numbered(allocations, "allocation_id"),
        }

    def hours(self):
        return self.choice(
            [Decimal(0), Decimal("0.25"), self.amount(50), self.amount(50)]
        )

    def numbered(self, rows, key_column):
        self.shuffle(rows)
        return [
            {key_column: LARGE_ID + 3 * index} | row for index, row in enumerate(rows)
        ]

    def feeds(self):
        staff_weights = {
            "department": 1,
            "hire": 5,
            "salary": 4,
            "appoint": 6,
            "transfer": 2,
        }
        course_weights = {
            "layout": 3,
            "instance": 5,
            "plan": 5,
            "replan": 3,
            "enrol": 4,
            "reschedule": 1,
        }
        request_weights = {"share": 5, "derived": 4, "move": 4}
        return {
            "staff_change": self.feed(
                staff_weights | {"leave": 4, "renumber": 2}, self.staff_row, 260
            ),
            "course_change": self.feed(
                course_weights | {"cancel": 1, "retire": 3, "recode": 1},
                self.course_row,
                300,
            ),
            "allocation_request": self.feed(request_weights, self.request, 700),
        }

    def request_lists(self):
        registry_weights = dict.fromkeys(
            ["close", "withdraw", "rekey_department", "rekey_instance"], 1
        )
        setup_kinds = [
            "activity",
            "formula",
            "drop_activity",
            "revise",
            "rekey_activity",
            "limit",
        ]
        setup_kinds = dict.fromkeys(setup_kinds, 1) | {
            "add_value": 2,
            "rename_value": 4,
            "drop_value": 2,
        }
        return {
            "registry_change": self.feed(registry_weights, self.registry_row, 120),
            "setup_change": self.feed(setup_kinds, self.setup_row, 280),
        }

    def registry_row(self, kind):
        return {
            "department_name": self.choice([*self.departments, "Art"]),
            "department_id": self.choice([*range(6), 77]),
            "new_department_id": self.choice([1, 77, *range(10, 40)]),
            "course_code": self.choice([self.course(), self.course(), "gone"]),
            "instance_id": self.instance(new=0.1),
            "new_instance_id": self.choice(
                [self.instance(new=0.9)] * 6 + ["lost", "😀" * 33]
            ),
        }

    def setup_row(self, kind):
        ids, names = ([activity[index] for activity in ACTIVITIES] for index in (0, 1))
        lookup_values = {
            "job_title": ["Tutor", "tutor", "Chargé", "Dean", "", "P1", "t" * 81],
            "study_period": ["P1", "P2", "P3", "P4", "S", "😀😀", "P10"],
            "room": ["P1"],
        }
        (list_name,) = self.choices(list(lookup_values), [5, 5, 1])
        settings = {
            "factor": self.amount(4) - Decimal("0.5"),
            "is_derived": self.random() < 0.5,
            **{
                name: self.amount(3)
                for name in ("const_hours", "hp_coeff", "students_coeff")
            },
        }
        fill_rate = 0.3 if kind == "revise" else 0.9
        return {
            name: value for name, value in settings.items() if self.random() < fill_rate
        } | {
            "activity_name": self.choice([*names, "Trip", "trip", "Viva", "Quiz"]),
            "activity_id": self.choice([*ids, 99]),
            "new_activity_id": self.choice([1, 99, *range(100, 108)]),
            "max_instances_per_period": self.choice([0, 1, 2, 2, 3, 5, 2**31 - 1]),
            "list_name": list_name,
            "value": self.choice(lookup_values[list_name]),
            "new_value": self.choice(lookup_values[list_name]),
            "quarter_num": self.randrange(6),
        }

    def feed(self, kind_weights, make_row, count):
        rows = []
        for index in range(count * self.size):
            days = index * 60 // (count * self.size) - self.choice([0, 0, 0, 14, 29])
            (kind,) = self.choices(
                [*kind_weights, "note", "HIRE", "move "],
                [*kind_weights.values(), *[0.1] * 3],
            )
            sent_at = datetime(2025, 9, 1, 23, 30) + timedelta(days=days)
            row = make_row(kind) | {"sent_at": sent_at, "kind": kind}
            row = {
                column: value for column, value in row.items() if self.random() > 0.02
            }
            rows += [row | {"seq": (index - 5) * 2**31}] * self.choice(
                [1] * 12 + [2, 3]
            )
        self.shuffle(rows)
        return rows

    def staff_row(self, kind):
        keys = range(20 * self.size, 70 * self.size)
        return {
            "employee_id": self.choice([self.person()] * 5 + [self.renumbered()]),
            "new_employee_id": self.choice([self.person()] + [self.renumbered()] * 4),
            **self.personal_data(
                self.choice([*keys, "9" * 32]), self.choice(keys) - 10 * self.size
            ),
            "department_name": self.choice(
                [*self.departments, *self.departments, "Art", "art"]
            ),
            "supervisor_id": self.choice([None, self.person()]),
            "version_no": self.randrange(1, 6),
            "salary_hour": self.typed(),
        }

    def renumbered(self):
        return 5000 + self.randrange(14 * self.size)

    def course_row(self, kind):
        invalid_term = self.choice(
            [{}] * 12 + [{"study_year": 1999}, {"study_period": "P1 "}]
        )
        return {
            **self.term(),
            **invalid_term,
            "course_code": self.course(),
            "new_course_code": self.choice([self.course(), f"N{self.randrange(12)}"]),
            "course_name": f"Name {self.randrange(99)}",
            "version_no": self.randrange(1, 6),
            "hp": self.typed(),
            "min_students": self.randrange(-2, 25),
            "max_students": self.randrange(20, 70),
            "instance_id": self.choice([self.instance(new=0.35)] * 30 + ["y" * 33]),
            "num_students": self.randrange(-4, 90),
            "activity_name": self.choice(
                ["Talk", "lab", "Étude"] * 3 + ["Marking", "talk"]
            ),
            "planned_hours": self.typed(),
        }

    def request(self, kind):
        valid_activities = (
            ["Talk", "lab", "Étude"] if kind == "share" else ["Marking", "Feedback"]
        )
        shares = ["1", "0.5", "0.3333", "0.1", "0", "-0.0001", "-0.5", "99999999.9999"]
        row = {
            "batch_id": self.choice([0, *self.choices(range(150 * self.size), k=5)]),
            "employee_id": self.choice(
                [self.person(), self.renumbered(), *self.teachers(10)]
            ),
            "course_instance_id": self.instance(new=0.15),
            "activity_name": self.choice(
                valid_activities * 6 + ["Talk ", "Defence", "Étude", "Marking"]
            ),
            "salary_version_no": self.choice([1, 1, 2, 3, 4]),
            "hours_share": Decimal(self.choice(shares)),
            "allocation_id": LARGE_ID
            + 3 * self.randrange(-3, self.allocation_count + 3),
        }
        null_columns = self.sample(
            ["employee_id", "course_instance_id"], self.choice([0, 1, 1, 1, 1, 2])
        )
        return row | dict.fromkeys(null_columns if kind == "move" else [])
