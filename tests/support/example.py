"""An example campaign that covers every group type and is small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from tests.support.tables import make_feed_rows

FIRST, SECOND, THIRD = (date(2025, 10, day) for day in (1, 2, 3))

MAPPING = [
    (1, "1,001", "sa", "D1"),
    (2, "1002", "sa", "D1"),
    (3, "1003", "sb", "D1"),
    (4, "1004", None, "D1"),
    (5, "1005", None, "D2"),
    (6, "1006", "sc", None),
    (7, "1007", None, None),
    (8, "1008", "sd", "D3"),
    (9, "1002", "sa", "D1"),
]
TABLES = {
    "id_mapping": MAPPING,
    "buyer_feed": make_feed_rows(
        ("2025-10-01 08:00:00", " 1001 ", 60, 50, 6, 7, 70),
        ("2025-10-01 20:00:00", "1001", 40, 40, 4, 5, 45),
        (FIRST, "1002", 100, 90, 10, 12, 110),
        (FIRST, "1003", 80, 75, 0, 0, 90),
        (SECOND, "1003", 40, "oops", 5, 6, 50),
        (FIRST, "1004", 999, 999, 9, 9, 999),
        (FIRST, "1005", 50, 45, 5, 5, 55),
        (SECOND, "1005", 0, 0, 0, 0, 0),
        (FIRST, "1006", 30, 28, 3, 3, 33),
        (FIRST, "1007", 10, 9, 1, 1, 12),
        ("not a date", "1001", 500, 500, 5, 5, 500),
        (FIRST, "9999", 77, 77, 7, 7, 77),
    ),
    "server_feed": make_feed_rows(
        (FIRST, "D1", 270, 18, 2, 10),
        (THIRD, "D1", 40, 2, 0, 0),
        (FIRST, "D2", 60, 4, 1, 0),
    ),
    "studio_feed": make_feed_rows(
        (FIRST, "sa", 195, 190, 180, 19),
        (SECOND, "sb", 40, 38, 36, 4),
        (FIRST, "sc", 30, 27, 25, 3),
    ),
}
