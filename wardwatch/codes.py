"""Code lists that give the source columns their meaning.

The values must equal those of the hospital system the tables come from, so they are
stated here once, in plain form, and every operator takes a ``Codes`` instance.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Ranks of officers (1 to 11 and 22), of other ranks (12 to 19 and 23) and of
# civilian workers (29). Rank 20 is a family member or civilian whose category
# follows the sponsoring patient.
OFFICER_RANKS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 22)
ENLISTED_RANKS = (12, 13, 14, 15, 16, 17, 18, 19, 23)
WORKER_RANKS = (29,)
FAMILY_RANK = 20

# room_type: 1 ordinary inpatient stay ("general"), 2 care unit ("care").
GENERAL_ROOM = 1
CARE_ROOM = 2
# room_case: 0 beds in service ("working"), 1 beds in storage ("stored").
WORKING_CASE = 0
STORED_CASE = 1

# Account groups whose members may log in.
ALLOWED_GROUPS = (1001, 1005, 1010)
# The group checked by the single-group membership test.
CHECKED_GROUP = 1011

# Display names of the named hospital buildings 1 to 9, exactly as the source system
# writes them (the names of buildings 7 and 9 carry a stray space and are kept so).
# The list order is also the report's row order.
BUILDING_LABELS = (
    (1, "مستشفي الجراحة"),
    (2, "مستشفى الباطنة"),
    (3, "مستشفى الجهاز التنفسي"),
    (4, "مستشفى الاسنان التخصصي"),
    (5, "مستشفى الطوارئ والحوادث"),
    (6, "مستشفى الكلى"),
    (7, "مستشفى القلب "),
    (8, "مستشفى العيون التخصصي"),
    (9, " مركز السموم"),
)
UNKNOWN_LABEL = "Unknown"
# Label of the report's total row ("the total").
TOTAL_LABEL = "الإجمالى"

# Patient number used for unidentified patients; never part of the census.
PLACEHOLDER_PATIENT = 0

# Occupant categories in report order, and the room types as they appear in column
# names.
CATEGORIES = (
    "officer",
    "enlisted",
    "worker",
    "officer_family",
    "enlisted_family",
    "civilian",
)
ROOM_TYPE_NAMES = (("general", GENERAL_ROOM), ("care", CARE_ROOM))


@dataclass(frozen=True)
class Codes:
    """All code lists in one value, so a caller can run the operators with other codes."""

    officer_ranks: tuple[int, ...] = OFFICER_RANKS
    enlisted_ranks: tuple[int, ...] = ENLISTED_RANKS
    worker_ranks: tuple[int, ...] = WORKER_RANKS
    family_rank: int = FAMILY_RANK
    general_room: int = GENERAL_ROOM
    care_room: int = CARE_ROOM
    working_case: int = WORKING_CASE
    stored_case: int = STORED_CASE
    allowed_groups: tuple[int, ...] = ALLOWED_GROUPS
    checked_group: int = CHECKED_GROUP
    building_labels: tuple[tuple[int, str], ...] = BUILDING_LABELS
    unknown_label: str = UNKNOWN_LABEL
    total_label: str = TOTAL_LABEL
    placeholder_patient: int = PLACEHOLDER_PATIENT
    categories: tuple[str, ...] = field(default=CATEGORIES)

    @property
    def room_types(self) -> tuple[tuple[str, int], ...]:
        return (("general", self.general_room), ("care", self.care_room))

    @property
    def label_order(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.building_labels)


DEFAULT_CODES = Codes()
