"""Validated parameters of a turf run."""

from __future__ import annotations

from dataclasses import dataclass

from doorgrid.functions.geo import MAX_TILE_ZOOM, MIN_TILE_ZOOM


@dataclass(frozen=True)
class TurfParams:
    """Settings shared by the cut, the merge and the numbering.

    * ``min_zoom`` / ``max_zoom``: coarsest and finest tile level of a turf.
    * ``split_at``: a level is used when the densest child tile of the
      record's parent holds at least this many targets. Either one number or
      a mapping ``{level: threshold}`` for every level above ``min_zoom``.
    * ``small_below``: turfs with fewer members are dissolved by the merge.
    * ``recipient_min`` / ``recipient_max``: inclusive size range of a turf
      that may receive members of a dissolved turf.
    * ``geo``: column of the organising area no turf may cross.
    * ``on_no_recipient``: ``'null'`` leaves a member with no eligible
      neighbour off every list; ``'keep'`` leaves it in its own turf.
    """

    min_zoom: int = 9
    max_zoom: int = 14
    split_at: int | tuple[tuple[int, int], ...] = 20
    small_below: int = 10
    recipient_min: int = 10
    recipient_max: int = 40
    geo: str = "county_code"
    on_no_recipient: str = "null"

    def __post_init__(self) -> None:
        if isinstance(self.split_at, dict):
            object.__setattr__(self, "split_at", tuple(sorted(self.split_at.items())))
        self.validate()

    def validate(self) -> None:
        for name in ("min_zoom", "max_zoom"):
            z = getattr(self, name)
            if not isinstance(z, int) or not MIN_TILE_ZOOM <= z <= MAX_TILE_ZOOM:
                raise ValueError(f"{name} must be an integer in {MIN_TILE_ZOOM}..{MAX_TILE_ZOOM}")
        if self.min_zoom >= self.max_zoom:
            raise ValueError("min_zoom must be smaller than max_zoom")
        if self.recipient_min > self.recipient_max:
            raise ValueError("recipient_min must not exceed recipient_max")
        if self.small_below < 0 or self.recipient_min < 0:
            raise ValueError("sizes must not be negative")
        if self.on_no_recipient not in ("null", "keep"):
            raise ValueError("on_no_recipient must be 'null' or 'keep'")
        levels = set(self.levels)
        if isinstance(self.split_at, tuple):
            given = {lvl for lvl, _ in self.split_at}
            if given != levels:
                raise ValueError(f"split_at needs a threshold for each level in {sorted(levels)}")
            if any(t < 1 for _, t in self.split_at):
                raise ValueError("split thresholds must be positive")
        elif not isinstance(self.split_at, int) or self.split_at < 1:
            raise ValueError("split_at must be a positive integer or a mapping per level")

    @property
    def levels(self) -> list[int]:
        """Levels at which a split can happen: ``min_zoom + 1 .. max_zoom``."""
        return list(range(self.min_zoom + 1, self.max_zoom + 1))

    def threshold(self, level: int) -> int:
        if isinstance(self.split_at, tuple):
            return dict(self.split_at)[level]
        return self.split_at

    def with_(self, **changes) -> TurfParams:
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return TurfParams(**values)
