"""Business settings of the stock, purchase and sales jobs.

The defaults reproduce the production behaviour; callers override them per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Status labels written by the stock policy reports (data, kept in Portuguese).
MIN_STOCK_TOO_LOW = "estoque minimo abaixo do recomendado"
MIN_STOCK_SUFFICIENT = "estoque minimo acima do recomendado"

# Label of a purchase line whose quantity is out of line with demand, and of the rest.
REVIEW_ORDER = "VERIFICAR ORDEM DE COMPRA"
ORDER_OK = "OK"

# Group names of the four dedicated stock report tabs, and of the painting tab.
GROUP_MOULDED = "INJETADO"
GROUP_PREPARATION = "ALMOXARIFADO ELABORACAO"
GROUP_SUSEPE = "SUSEPE"
GROUP_PACKAGING = "EMBALAGEM"
GROUP_PAINTING = "PINTURA"
DEDICATED_GROUPS = (GROUP_MOULDED, GROUP_PREPARATION, GROUP_SUSEPE, GROUP_PACKAGING)

# Dashboard tab names and the group report each one shows.
REPORT_TABS = {
    "injetado": GROUP_MOULDED,
    "elaboracao": GROUP_PREPARATION,
    "susepe": GROUP_SUSEPE,
    "embalagens": GROUP_PACKAGING,
}


@dataclass(frozen=True)
class MovementSettings:
    """Which stock issues count as demand."""

    min_year: int = 2023
    active_status: int = 0
    excluded_groups: tuple[int, ...] = (5000, 3068)
    attended_status: int = 2
    fan_out: bool = True


@dataclass(frozen=True)
class PolicySettings:
    """Constants of the reorder-point formula."""

    working_days: int = 22
    status_days: int = 22
    safety: int = 1


@dataclass(frozen=True)
class PurchaseSettings:
    """Which purchase lines are open, and how units convert."""

    open_status: str = "Pendente"
    planning_states: tuple[int, ...] = (0, 2)
    unit_factors: dict[str, int] = field(default_factory=lambda: {"CT": 100})
    # Review a line when quantity > tolerance_num / tolerance_den * reorder point (1.2).
    tolerance_num: int = 6
    tolerance_den: int = 5


@dataclass(frozen=True)
class SalesScope:
    """Brand, product group and inclusive time range of the sales report."""

    start: dt.datetime = dt.datetime(2024, 1, 1)
    end: dt.datetime = dt.datetime(2024, 12, 31)
    brand: str = "INFINITY"
    group_id: int = 5009
    history_start: dt.datetime = dt.datetime(2024, 1, 1)
