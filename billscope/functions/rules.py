"""Business rules: payment method, CRM status codes, percentage change."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

#: CRM status option codes and the status they stand for; other codes pass
#: through unchanged.
STATUS_LABELS = {
    "763": "ACTIF", "755": "ACTIF", "746": "ACTIF",
    "747": "INACTIF", "748": "INACTIF", "751": "INACTIF",
    "749": "TEST", "750": "TEST",
}

#: Payment methods, in order of precedence.
CARD, MANDATE, TRANSFER = "carte logée", "mandat", "virement"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_status_code(c: Column | str, labels: dict[str, str] = STATUS_LABELS) -> Column:
    """Status label of a CRM option code, or the code itself if unknown."""
    c = _col(c)
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.coalesce(F.try_element_at(m, c), c)


def payment_method(card_holder: Column | str, mandate_id: Column | str) -> Column:
    """Lodged card if the account has a card holder, else direct-debit mandate
    if the entity has a mandate id, else bank transfer.  An empty string counts
    as present; only null counts as absent."""
    return (F.when(_col(card_holder).isNotNull(), F.lit(CARD))
            .when(_col(mandate_id).isNotNull(), F.lit(MANDATE))
            .otherwise(F.lit(TRANSFER)))


def round_half_even_2(c: Column) -> Column:
    """Round a double to 2 places by scaling, ties to even on the scaled value."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def percent_change(current: Column | str, previous: Column | str, rounded: bool = True) -> Column:
    """Percentage change with the project's rules, in order: both 0 gives 0;
    previous 0 gives +Infinity; current 0 gives -100; else
    (current - previous) / |previous| x 100, rounded to 2 places unless
    ``rounded`` is false."""
    cur, prev = _col(current), _col(previous)
    ratio = ((cur - prev).cast("double") / F.abs(prev).cast("double")) * F.lit(100.0)
    return (F.when((cur == 0) & (prev == 0), F.lit(0.0))
            .when(prev == 0, F.lit(float("inf")))
            .when(cur == 0, F.lit(-100.0))
            .otherwise(round_half_even_2(ratio) if rounded else ratio))
