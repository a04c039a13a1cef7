"""Key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_key(user: str | Column = "user_id", product: str | Column = "product_id") -> Column:
    """The legacy text key of a user-product pair.

    The rightmost 6 characters of ``'00' || user``, a dash, and the
    rightmost 6 characters of ``'0000' || product``. It is not fixed-width
    and it cuts ids longer than six digits, so distinct pairs can share a
    key: always group and join on the two ids, never on this string.
    """
    user = F.col(user) if isinstance(user, str) else user
    product = F.col(product) if isinstance(product, str) else product
    six = F.lit(6)
    return F.concat(
        F.right(F.concat(F.lit("00"), user.cast("string")), six),
        F.lit("-"),
        F.right(F.concat(F.lit("0000"), product.cast("string")), six),
    )
