"""Scalar column functions. Each returns a native Spark ``Column``."""

from cohortlens.functions.scalar import (
    apply_aliases,
    area_classes,
    censored_number,
    digits_number,
    entity_label,
    normalize_key,
    pair_label,
    plain_number,
    residual,
    season_label,
    sign_class,
    strip_ws,
    year_from_name,
)

__all__ = [
    "apply_aliases",
    "area_classes",
    "censored_number",
    "digits_number",
    "entity_label",
    "normalize_key",
    "pair_label",
    "plain_number",
    "residual",
    "season_label",
    "sign_class",
    "strip_ws",
    "year_from_name",
]
