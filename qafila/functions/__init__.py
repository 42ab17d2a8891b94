"""Column-level helpers: text cleaning, keys, safe arithmetic, calendar and banding.

Everything here returns built-in Spark expressions, so it stays inside
whole-stage code generation.
"""

from qafila.functions.text import trim_strings, fold_case, id_string
from qafila.functions.keys import md5_key, md5_prefix_below
from qafila.functions.numbers import ratio, round_half_up, to_double
from qafila.functions.calendar import utc_date, date_key, year_month, is_fri_sat
from qafila.functions.bands import first_match, band_desc, band_asc

__all__ = [
    "trim_strings", "fold_case", "id_string", "md5_key", "md5_prefix_below",
    "ratio", "round_half_up", "to_double", "utc_date", "date_key", "year_month",
    "is_fri_sat", "first_match", "band_desc", "band_asc",
]
