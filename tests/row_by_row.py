"""A brute-force reference model that applies changes row by row to in-memory tables."""

import re
from copy import deepcopy
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from rostra.model.feeds import FEEDS
from rostra.model.tables import COEFFICIENT_COLUMNS, EXPORT_TABLES

EFFECTIVE_OUTCOMES = {"inserted", "applied", "deleted"}
MAX_AMOUNT = Decimal("99999999.99")
PERIODS = ("P1", "P2", "P3", "P4")
PERSONAL_COLUMNS = [
    "personal_number",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "address",
]
EMPLOYEE_ID_COLUMNS = [
    ("employee", "employee_id"),
    ("employee", "supervisor_id"),
    ("department", "manager_employee_id"),
    ("employee_salary_history", "employee_id"),
    ("allocation", "employee_id"),
]


def round_half_up(value, quantum="0.01"):
    return value.quantize(Decimal(quantum), ROUND_HALF_UP, Context(prec=200))


def number(text, min_value, max_value, quantum="0.01"):
    if text is not None and re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", text):
        value = round_half_up(Decimal(text), quantum)
        return value if Decimal(min_value) <= value <= Decimal(max_value) else None


def has_nulls(row, *columns):
    return any(row[column] is None for column in columns)


def has_valid_term(row):
    return row["study_year"] in range(2000, 2101) and row["study_period"] in PERIODS


class ReferenceDatabase:
    """In-memory database with one handler per change kind, named after that kind.

    Each handler takes a change row and returns its outcome.
    """

    def __init__(self, data):
        self.tables = deepcopy(data)
        self.last_id = {
            name: max((row[spec.key] for row in data[name]), default=0)
            for name, spec in EXPORT_TABLES.items()
            if spec.generated_key
        }
        limits = [row["max_instances_per_period"] for row in data["allocation_rule"]]
        self.limit = min(limits, default=4)
        self.last_stored_employee = self.last_id["employee"]
        self.spent_ids = {
            row[column] for table, column in EMPLOYEE_ID_COLUMNS for row in data[table]
        }
        layouts = sorted(
            data["course_layout_version"], key=lambda row: -row["layout_version_id"]
        )
        self.courses = {
            row["course_code"]: row.get("course_name")
            for row in data["course_instance"] + layouts
        }

    def changes(self, *kinds):
        feed = next(name for name, spec in FEEDS.items() if kinds[0] in spec.kinds)
        rows_by_seq = {
            row["seq"]: row for row in self.tables[feed] if row["kind"] in kinds
        }
        return [rows_by_seq[seq] for seq in sorted(rows_by_seq)]

    def apply(self, *kinds):
        return {
            row["seq"]: getattr(self, row["kind"])(row) for row in self.changes(*kinds)
        }

    def all(self, table, **filters):
        return [row for row in self.tables[table] if filters.items() <= row.items()]

    def one(self, table, **filters):
        return next(
            (row for row in self.tables[table] if filters.items() <= row.items()), None
        )

    def delete(self, table, **filters):
        for row in self.all(table, **filters):
            self.tables[table].remove(row)
        return "deleted"

    def insert(self, table, row, **values):
        spec = EXPORT_TABLES[table]
        if spec.generated_key:
            values[spec.key] = self.last_id[table] = self.last_id[table] + 1
        self.tables[table].append(
            {column: (row | values).get(column) for column in spec.columns}
        )
        return "inserted"

    def update(self, rows, **values):
        for row in rows:
            row.update(values)
        return "applied" if rows else "unknown"

    def department(self, row):
        if row["department_name"] is None:
            return "invalid"
        existing = self.one("department", department_name=row["department_name"])
        return "skipped" if existing else self.insert("department", row)

    def hire(self, row):
        if has_nulls(
            row, *PERSONAL_COLUMNS, "department_name", "job_title", "skill_set"
        ):
            return "invalid"
        if len(row["personal_number"]) > 32 or len(row["job_title"]) > 80:
            return "invalid"
        if not (
            department := self.one("department", department_name=row["department_name"])
        ):
            return "unknown_department"
        if (supervisor_id := row["supervisor_id"]) is not None:
            if supervisor_id > self.last_stored_employee or not self.one(
                "employee", employee_id=supervisor_id
            ):
                return "unknown_supervisor"
        if self.one("employee", personal_number=row["personal_number"]):
            return "skipped"
        if self.one("employee", email=row["email"]):
            return "email_taken"
        return self.insert("employee", row, department_id=department["department_id"])

    def salary(self, row):
        hourly_rate = number(row["salary_hour"], "0.01", MAX_AMOUNT)
        employee_id = row["employee_id"]
        if hourly_rate is None or has_nulls(row, "employee_id", "version_no"):
            return "invalid"
        if not self.one("employee", employee_id=employee_id):
            return "unknown_employee"
        if self.one(
            "employee_salary_history",
            employee_id=employee_id,
            version_no=row["version_no"],
        ):
            return "duplicate"
        return self.insert("employee_salary_history", row, salary_hour=hourly_rate)

    def objection_to_manager(self, row):
        employee_id = row["employee_id"]
        if not (
            department := self.one("department", department_name=row["department_name"])
        ):
            return "unknown_department"
        if employee_id is None:
            return None
        if not (employee := self.one("employee", employee_id=employee_id)):
            return "unknown_employee"
        if employee["department_id"] != department["department_id"]:
            return "other_department"
        if any(
            other != department
            for other in self.all("department", manager_employee_id=employee_id)
        ):
            return "already_manager"

    def set_manager(self, row):
        matches = self.all("department", department_name=row["department_name"])
        return self.update(matches, manager_employee_id=row["employee_id"])

    def appoint(self, row):
        return self.objection_to_manager(row) or self.set_manager(row)

    def appoint_at_once(self):
        """Validate appointments against one state and apply each department's latest valid one."""
        rows = self.changes("appoint")
        outcomes = {
            row["seq"]: self.objection_to_manager(row) or "superseded" for row in rows
        }
        latest = {
            row["department_name"]: row
            for row in rows
            if outcomes[row["seq"]] == "superseded"
        }
        return outcomes | {row["seq"]: self.set_manager(row) for row in latest.values()}

    def transfer(self, row):
        if not (
            department := self.one("department", department_name=row["department_name"])
        ):
            return "unknown"
        matches = self.all("employee", employee_id=row["employee_id"])
        return self.update(matches, department_id=department["department_id"])

    def leave(self, row):
        employee_id = row["employee_id"]
        if not self.one("employee", employee_id=employee_id):
            return "unknown"
        salaries = self.all("employee_salary_history", employee_id=employee_id)
        if (
            self.one("allocation", employee_id=employee_id)
            or any(
                self.one("allocation", salary_version_id=s["salary_version_id"])
                for s in salaries
            )
            or self.one("department", manager_employee_id=employee_id)
        ):
            return "blocked"
        self.update(self.all("employee", supervisor_id=employee_id), supervisor_id=None)
        self.delete("employee_salary_history", employee_id=employee_id)
        return self.delete("employee", employee_id=employee_id)

    def renumber(self, row):
        old_id = row["employee_id"]
        new_id = row["new_employee_id"]
        if None in (old_id, new_id) or new_id in self.spent_ids:
            return "refused"
        self.spent_ids.add(new_id)
        if not self.one("employee", employee_id=old_id):
            return "unknown"
        for table, column in EMPLOYEE_ID_COLUMNS:
            self.update(self.all(table, **{column: old_id}), **{column: new_id})
        return "applied"

    def layout(self, row):
        hp = number(row["hp"], "0.1", "999.9", "0.1")
        code = row["course_code"]
        if has_nulls(
            row,
            "course_code",
            "course_name",
            "version_no",
            "min_students",
            "max_students",
        ):
            return "invalid"
        if (
            hp is None
            or len(code) > 16
            or not 0 <= row["min_students"] <= row["max_students"]
        ):
            return "invalid"
        if self.one(
            "course_layout_version", course_code=code, version_no=row["version_no"]
        ):
            return "skipped"
        name = self.courses.get(code)
        self.courses[code] = row["course_name"] if name is None else name
        return self.insert(
            "course_layout_version", row, hp=hp, course_name=self.courses[code]
        )

    def instance(self, row):
        if has_nulls(row, "instance_id", "course_code", "version_no", "num_students"):
            return "invalid"
        if (
            len(row["instance_id"]) > 32
            or not has_valid_term(row)
            or row["num_students"] < 0
        ):
            return "invalid"
        code = row["course_code"]
        version = row["version_no"]
        if not self.one("course_layout_version", course_code=code, version_no=version):
            return "unknown_layout"
        if self.one("course_instance", instance_id=row["instance_id"]):
            return "skipped"
        return self.insert("course_instance", row, layout_version_no=version)

    def plan(self, row):
        hours = number(row["planned_hours"], 0, MAX_AMOUNT)
        instance_id = row["instance_id"]
        if not (
            activity := self.one(
                "teaching_activity", activity_name=row["activity_name"]
            )
        ):
            return "ignored"
        if hours is None:
            return "invalid"
        if not self.one("course_instance", instance_id=instance_id):
            return "unknown_instance"
        if activity["is_derived"]:
            return "derived"
        plan_key = {
            "course_instance_id": instance_id,
            "activity_id": activity["activity_id"],
        }
        if not (existing := self.all("planned_activity", **plan_key)):
            return self.insert("planned_activity", plan_key, planned_hours=hours)
        return (
            "duplicate"
            if row["kind"] == "plan"
            else self.update(existing, planned_hours=hours)
        )

    replan = plan

    def enrol(self, row):
        if row["num_students"] is None or row["num_students"] < 0:
            return "invalid"
        matches = self.all("course_instance", instance_id=row["instance_id"])
        return self.update(matches, num_students=row["num_students"])

    def reschedule(self, row):
        if not has_valid_term(row):
            return "invalid"
        matches = self.all("course_instance", instance_id=row["instance_id"])
        return self.update(
            matches, study_year=row["study_year"], study_period=row["study_period"]
        )

    def cancel(self, row):
        if not self.one("course_instance", instance_id=row["instance_id"]):
            return "unknown"
        self.delete("planned_activity", course_instance_id=row["instance_id"])
        self.delete("allocation", course_instance_id=row["instance_id"])
        return self.delete("course_instance", instance_id=row["instance_id"])

    def retire(self, row):
        code = row["course_code"]
        version = row["version_no"]
        if not self.one("course_layout_version", course_code=code, version_no=version):
            return "unknown"
        if self.one("course_instance", course_code=code, layout_version_no=version):
            return "blocked"
        return self.delete(
            "course_layout_version", course_code=code, version_no=version
        )

    def recode(self, row):
        old_code = row["course_code"]
        new_code = row["new_course_code"]
        if (
            old_code not in self.courses
            or new_code is None
            or len(new_code) > 16
            or new_code in self.courses
        ):
            return "refused"
        self.courses[new_code] = self.courses.pop(old_code)
        for table in ("course_layout_version", "course_instance"):
            self.update(self.all(table, course_code=old_code), course_code=new_code)
        return "applied"

    def hours_for(self, row, activity, instance):
        if (
            row["kind"] == "share"
            and not activity["is_derived"]
            and row["hours_share"] is not None
        ):
            filters = {"course_instance_id": row["course_instance_id"]}
            if plan := self.one(
                "planned_activity", activity_id=activity["activity_id"], **filters
            ):
                return round_half_up(
                    plan["planned_hours"] * activity["factor"] * row["hours_share"]
                )
        if row["kind"] == "derived" and activity["is_derived"] and instance:
            code = instance["course_code"]
            version = instance["layout_version_no"]
            layout = self.one(
                "course_layout_version", course_code=code, version_no=version
            )
            if layout and not has_nulls(activity, *COEFFICIENT_COLUMNS):
                operands = zip(
                    COEFFICIENT_COLUMNS, (1, layout["hp"], instance["num_students"])
                )
                return round_half_up(
                    sum(activity[column] * value for column, value in operands)
                )

    def objection_to_place(
        self, employee_id, instance, activity_id, moved_allocation=None
    ):
        allocations = self.all("allocation", employee_id=employee_id)
        other_keys = [
            (a["course_instance_id"], a["activity_id"])
            for a in allocations
            if a is not moved_allocation
        ]
        if (instance["instance_id"], activity_id) in other_keys:
            return "duplicate"
        term = {column: instance[column] for column in ("study_year", "study_period")}
        term_instance_ids = {
            row["instance_id"] for row in self.all("course_instance", **term)
        }
        is_new = all(
            a["course_instance_id"] != instance["instance_id"] for a in allocations
        )
        if (
            len(term_instance_ids & {instance_id for instance_id, _ in other_keys})
            + is_new
            > self.limit
        ):
            return "over_limit"

    def share(self, row):
        employee_id = row["employee_id"]
        version = row["salary_version_no"]
        activity = self.one("teaching_activity", activity_name=row["activity_name"])
        instance = self.one("course_instance", instance_id=row["course_instance_id"])
        hours = activity and self.hours_for(row, activity, instance)
        if hours is None:
            return "no_hours"
        salary = self.one(
            "employee_salary_history", employee_id=employee_id, version_no=version
        )
        if not (salary and instance and self.one("employee", employee_id=employee_id)):
            return "unknown_reference"
        if not 0 <= hours <= MAX_AMOUNT:
            return "bad_hours"
        violation = self.objection_to_place(
            employee_id, instance, activity["activity_id"]
        )
        return violation or self.insert(
            "allocation", row | activity | salary, allocated_hours=hours
        )

    derived = share

    def move(self, row):
        if not (
            allocation := self.one("allocation", allocation_id=row["allocation_id"])
        ):
            return "unknown"
        target = allocation | {
            column: value for column, value in row.items() if value is not None
        }
        employee_id = target["employee_id"]
        instance_id = target["course_instance_id"]
        instance = self.one("course_instance", instance_id=instance_id)
        if not (instance and self.one("employee", employee_id=employee_id)):
            return "unknown"
        violation = self.objection_to_place(
            employee_id, instance, allocation["activity_id"], allocation
        )
        return violation or self.update(
            [allocation], employee_id=employee_id, course_instance_id=instance_id
        )

    def replay(self):
        """Apply all feeds in timestamp order.

        Hires and allocation inserts consume an id even when they are rejected.
        """
        requested_ids = {row["new_employee_id"] for row in self.changes("renumber")}
        self.last_id["employee"] = max(
            (self.spent_ids | requested_ids) - {None}, default=0
        )
        self.last_stored_employee = float("inf")
        child_rows = self.tables["planned_activity"] + self.tables["allocation"]
        dangling_ids = {row["course_instance_id"] for row in child_rows}
        dangling_ids -= {row["instance_id"] for row in self.tables["course_instance"]}
        change_log = {
            (row["sent_at"] or datetime.min, rank, row["seq"], name): row
            for rank, name in enumerate(FEEDS)
            for row in self.tables[name]
        }
        outcomes = {}
        for (*_, seq, feed), row in sorted(change_log.items()):
            kind = row["kind"]
            table = {
                "hire": "employee",
                "share": "allocation",
                "derived": "allocation",
            }.get(kind)
            consumed_ids = {table: self.last_id[table] + 1} if table else {}
            if kind not in FEEDS[feed].kinds:
                outcomes[feed, seq] = "unknown_kind"
            elif kind == "instance" and row["instance_id"] in dangling_ids:
                outcomes[feed, seq] = "refused"
            else:
                outcomes[feed, seq] = getattr(self, kind)(row)
                self.last_id |= consumed_ids
        return outcomes
