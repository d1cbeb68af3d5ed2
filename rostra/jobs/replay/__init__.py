"""Replay all changes from the three feeds in a single chronological order.

The result is equivalent to applying the changes one at a time, but they are processed in bulk.
Courses do not depend on staff, and neither depends on allocations except when an employee leaves.
Each step therefore computes its full history, and later steps read it with as-of lookups:

1. ``people``: departments, the person each employee id refers to, salary versions and transfers;
2. ``courses``: the course each code refers to, and the validity intervals of layouts and instances;
3. ``runs``: the term, enrolment and plan of each instance during its validity interval;
4. ``work``: allocations, managers and departures, processed sequentially in small independent groups.
"""
