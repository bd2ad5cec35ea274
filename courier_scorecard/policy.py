"""The rating policy: every constant the courier rating depends on, in one place.

A `RatingPolicy` is immutable and picklable. Operators take it as an argument, so a
different market, a calibrated grocery weight or a stricter time limit is a new policy
value rather than a code change.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace


@dataclass(frozen=True)
class RatingPolicy:
    # Order categories. An order can be in several categories at once.
    ecom_source: int = 9                      # orders with this source code are e-commerce
    ecom_outlet_word: str = "reverse"         # ... and so are orders of outlets whose name contains it
    bb_chain_id: int = 85                     # the grocery chain
    pharmacy_chain_id: int = 1205             # the pharmacy chain
    ecom_weight: float = 0.5                  # volume weight of an e-commerce order
    bb_weight: float = 0.75                   # volume weight (and on-time credit) of a grocery order
    pharmacy_weight: float = 1.0              # volume weight of a pharmacy order
    other_weight: float = 1.0                 # volume weight of an order in no category
    default_sla_minutes: int = 60             # time limit for chains without their own limit

    # Which orders and riders are rated.
    counted_status_below: int = 6             # order statuses below this count ...
    counted_status_extra: tuple[int, ...] = (8,)  # ... and these as well
    active_rider_status: int = 1
    excluded_rider_ids: tuple[int, ...] = (1,)          # house accounts
    excluded_cluster_ids: tuple[int, ...] = (1, 19)     # reserved pools
    excluded_cluster_words: tuple[str, ...] = ("test", "hub", "helper", "snapdeal")
    excluded_seller_word: str = "test"
    ignored_ticket_word: str = "addition"
    home_orders_only: bool = True             # orders summed under another cluster do not count

    # Working hours outside [min, max] are replaced by the default of the rider's shift.
    min_hours: float = 4.0
    max_hours: float = 13.0
    shift_default_hours: tuple[tuple[int, float], ...] = ((0, 4.0), (2, 11.0))
    other_shift_hours: float = 9.0

    # Attendance statuses.
    present_status: int = 0
    penalised_statuses: tuple[int, ...] = (2, 4)
    excused_statuses: tuple[int, ...] = (1, 3, 5)
    present_bonus: int = 10                   # present and delivered something
    penalty: int = -35                        # penalised day
    ticket_points: int = -10                  # each counted complaint

    # Daily score.
    orders_per_hour_coeff: float = 20.0
    on_time_share_coeff: float = 50.0
    tickets_divisor: float = 10.0             # each ticket takes a tenth of the score

    # Smoothing of the daily score into the weighted score.
    warmup_days: int = 3                      # running mean while fewer days were counted
    smoothing_alpha: float = 0.3              # exponential smoothing afterwards

    # Rating scale: weighted score min_score maps to 0 and max_score to rating_scale.
    min_score: float = -35.0
    max_score: float = 180.0
    rating_scale: float = 5.0

    # Storage form of the ratings table.
    float_limit: float = 999.99
    city_length: int = 5

    # Calibration of the grocery weight.
    calibration_days: int = 30
    role_weights: tuple[tuple[str, float], ...] = (("FT", 1.0), ("PRT", 0.5))

    def with_bb_weight(self, weight: float) -> "RatingPolicy":
        return replace(self, bb_weight=float(weight))

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> "RatingPolicy":
        """A policy from plain values (for example a JSON config); missing settings
        keep their defaults, lists become tuples and unknown names are refused."""
        known = {f.name for f in fields(cls)}
        unknown = sorted(set(values) - known)
        if unknown:
            raise ValueError(f"unknown policy settings: {', '.join(unknown)}")

        def frozen(v):
            return tuple(frozen(x) for x in v) if isinstance(v, (list, tuple)) else v
        return cls(**{k: frozen(v) for k, v in values.items()})


DEFAULT_POLICY = RatingPolicy()
