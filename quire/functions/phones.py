"""Phone number classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOBILE_PREFIX = "0912"
# City area codes and their city names.
CITY_CODES = {"021": "tehran", "031": "esfahan"}


def classify_phone(phone: Column) -> dict[str, Column]:
    """Columns kind, city, code, number for a phone text.

    A mobile prefix gives kind ``Mobile`` and nothing else; a known city area
    code gives kind ``City``, the city, the code and characters 4 to 11 as the
    local number.  Anything else, NULL included, gives four NULLs.
    """
    city = None
    code = None
    for prefix, name in CITY_CODES.items():
        hit = phone.startswith(prefix)
        city = F.when(hit, F.lit(name)) if city is None else city.when(hit, F.lit(name))
        code = F.when(hit, F.lit(prefix)) if code is None else code.when(hit, F.lit(prefix))
    is_city = city.isNotNull()
    return {
        "kind": F.when(phone.startswith(MOBILE_PREFIX), F.lit("Mobile")).when(is_city, F.lit("City")),
        "city": city,
        "code": code,
        "number": F.when(is_city, F.substring(phone, 4, 8)),
    }
