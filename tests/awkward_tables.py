"""Small pools of edge-case values for generating tables with many nulls, ties and duplicates.

All data is synthetic, including the malformed payloads and files.
"""

import json
import random
from datetime import datetime

BLANKS = [None, "", " \t"]
ARTISTS = [
    "Ada Lo",
    " ada\tLO ",
    "Bø",
    "BØ\n",
    "Lo",
    "Ada",
    "a%a",
    "é",
    "é",
    " ",
    "🎶",
]
TITLES = [
    "Blue",
    "blue ",
    "Blue  Sky",
    "Sky Blue Blue",
    "a.*b",
    "100%",
    "x\\y_",
    "🎶 ｚ",
    "b",
]
GENRES = ["Pop", " pop", "Hip-Hop", "indie\x0b\fpop", "jazz", "ALL", "Unknown"]
COUNTS = [None, "", "7", "007", "n/a", "1,000", "-3", "12\n", "9" * 18, "9" * 19, "٣"]
DATES = [
    "2001-02-03",
    "2001-02",
    "1999",
    "2001-02-30",
    "0999",
    "2001-2-3",
    " 2001",
    "soon",
    None,
]
TRACK_IDS = [f"t{i}" for i in range(24)] + ["T1", "", "ｚ", "🎶"]
ARTIST_IDS = ["a1", "A1", "a2", "a3", "a4", "a5", "a6", "m1", " "]
EPOCHS = [1704067200, 1735689599, 1735689600, 1735689601, 1736899200, 1738368001]

# Period, batch and cutoff boundaries, plus a daylight saving time transition.
BOUNDARY_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2024, 2, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 2),
    datetime(2025, 1, 15),
    datetime(2025, 1, 25),
    datetime(2025, 1, 31),
    datetime(2025, 2, 1),
    datetime(2025, 2, 2),
    datetime(2025, 2, 3),
]
MALFORMED_JSON = [
    None,
    "",
    "<html>",
    '{"artist": {"name": "cut',
    "null",
    "[]",
    "{}",
    "7",
    '"error"',
]
