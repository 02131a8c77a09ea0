"""Occupant categories from rank and sponsor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_category(rank: Column | str, codes: Codes = DEFAULT_CODES) -> Column:
    """'officer', 'enlisted' or 'worker' from the rank alone, otherwise NULL.

    Rank 20 (family or civilian) and unlisted or NULL ranks give NULL.
    """
    r = _col(rank)
    return (
        F.when(r.isin(*codes.officer_ranks), F.lit("officer"))
        .when(r.isin(*codes.enlisted_ranks), F.lit("enlisted"))
        .when(r.isin(*codes.worker_ranks), F.lit("worker"))
    )


def kinship_category(
    rank: Column | str,
    sponsor_num: Column | str,
    sponsor_rank: Column | str,
    codes: Codes = DEFAULT_CODES,
) -> Column:
    """Split the family rank by the sponsoring patient.

    'civilian' when there is no sponsor number, 'officer_family' or 'enlisted_family'
    when the sponsor (one hop) holds an officer or enlisted rank, and NULL otherwise:
    sponsor not found, sponsor of another or NULL rank, or any rank other than 20.
    """
    r, k, s = _col(rank), _col(sponsor_num), _col(sponsor_rank)
    family = r == F.lit(codes.family_rank)
    return (
        F.when(family & k.isNull(), F.lit("civilian"))
        .when(family & s.isin(*codes.officer_ranks), F.lit("officer_family"))
        .when(family & s.isin(*codes.enlisted_ranks), F.lit("enlisted_family"))
    )


def occupant_category(
    rank: Column | str,
    sponsor_num: Column | str,
    sponsor_rank: Column | str,
    codes: Codes = DEFAULT_CODES,
) -> Column:
    """Six-way category: the rank category, else the family split, else NULL."""
    return F.coalesce(
        rank_category(rank, codes), kinship_category(rank, sponsor_num, sponsor_rank, codes)
    )
