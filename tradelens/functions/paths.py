"""Run keys carried in the paths of tester output files.

Backtest report:     ``<root>/BKT_<ea>/RESULT-<symbol>-<yyyymmdd>-<tf>.html``
Optimization window: ``<root>/OPT_<ea>/RESULT-OPT-<symbol>-<yyyymmdd>-<tf>.html``
Tracker log:         ``<root>/VLD_<ea>/TRACK-<symbol>-<tf>.csv``
Parameter file:      ``<root>/presets/<ea>.set``

Matching is case-sensitive. Strategy names hold no ``/`` or ``-``; symbols are
six upper-case letters; timeframes are a unit letter and a number (M15, H1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKTEST_PATH = r"/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$"
OPTIMIZATION_PATH = r"/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$"
TRACKER_PATH = r"/VLD_([^/\-]+)/TRACK-([A-Z]{6})-([A-Z]+[0-9]+)\.csv$"
PARAM_FILE_PATH = r"^(.*/)?([^/]+)\.set$"


def _yyyymmdd(text: Column) -> Column:
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return iso.try_cast("date")


def report_kind(path: Column) -> Column:
    return (
        F.when(path.rlike(BACKTEST_PATH), F.lit("backtest"))
        .when(path.rlike(OPTIMIZATION_PATH), F.lit("optimization"))
    )


def report_keys(path: Column) -> dict[str, Column]:
    """kind, ea, symbol, date_to and timeframe of a report path; all NULL when it matches neither form."""
    bkt = path.rlike(BACKTEST_PATH)
    opt = path.rlike(OPTIMIZATION_PATH)

    def part(i: int) -> Column:
        return (
            F.when(bkt, F.regexp_extract(path, BACKTEST_PATH, i))
            .when(opt, F.regexp_extract(path, OPTIMIZATION_PATH, i))
        )

    return {
        "kind": report_kind(path),
        "ea": part(1),
        "symbol": part(2),
        "date_to": _yyyymmdd(part(3)),
        "timeframe": part(4),
    }


def _group(path: Column, pattern: str, i: int) -> Column:
    """Group ``i`` of ``pattern`` in ``path``; NULL when the path does not match (groups are never empty)."""
    return F.nullif(F.regexp_extract(path, pattern, i), F.lit(""))


def optimization_keys(path: Column) -> dict[str, Column]:
    """ea, symbol, timeframe and date_to of an optimization report path (NULL otherwise)."""

    def part(i: int) -> Column:
        return _group(path, OPTIMIZATION_PATH, i)

    return {"ea": part(1), "symbol": part(2), "timeframe": part(4), "date_to": _yyyymmdd(part(3))}


def backtest_keys(path: Column) -> dict[str, Column]:

    def part(i: int) -> Column:
        return _group(path, BACKTEST_PATH, i)

    return {"ea": part(1), "symbol": part(2), "timeframe": part(4), "date_to": _yyyymmdd(part(3))}


def tracker_keys(path: Column) -> dict[str, Column]:

    def part(i: int) -> Column:
        return _group(path, TRACKER_PATH, i)

    return {"ea": part(1), "symbol": part(2), "timeframe": part(3)}


def param_file_ea(path: Column) -> Column:
    """Strategy of a parameter file: its file name without the ``.set`` ending."""
    return F.when(path.rlike(PARAM_FILE_PATH), F.regexp_extract(path, PARAM_FILE_PATH, 2))
