"""The wide order table without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermart import schemas

PSEUDONYMS = {"order_key": "order_id", "user_key": "user_id", "rider_key": "rider"}
PERSONAL = {*PSEUDONYMS.values(), "user_name", "gender", "phone", "address", "remark"}
ANALYST_ORDERS = StructType(
    [StructField(key, StringType(), True) for key in PSEUDONYMS]
    + [f for f in schemas.ORDER_DETAIL.fields if f.name not in PERSONAL]
)


def pseudonym(value: Column, secret: bytes, kind: str) -> Column:
    """HMAC-SHA256 of a value in hexadecimal digits; NULL stays NULL.

    ``kind`` keeps, say, order 7 and customer 7 apart.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:").cast("binary"), value.cast("string").cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def analyst_orders(detail: DataFrame, secret: str) -> DataFrame:
    """Order rows with stable pseudonyms for orders, customers and riders.

    The same secret always gives the same keys. It is part of the query plan, so
    keep Spark's event logs of this job as safe as the secret itself.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could find the ids by trying them all")
    keys = [pseudonym(F.col(c), secret.encode(), c).alias(key) for key, c in PSEUDONYMS.items()]
    return detail.select(*keys, *ANALYST_ORDERS.fieldNames()[len(keys) :])
