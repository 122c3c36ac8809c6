"""Ages and age bands. The visit log's ``birth_date`` is a year, so ages are calendar-year differences."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years whose 1 January fits in a nanosecond timestamp, so that DataFrame libraries can load the prepared log.
_PORTABLE_YEARS = (1678, 2262)
# A donor's age bands for one year are stored as a 64-bit bitmask.
_MAX_EDGES = 63


def age_at_visit() -> Column:
    """Return the visit year minus the birth year recorded at that visit, with no plausibility check."""
    return F.try_subtract(F.year("visit_date"), F.col("birth_date"))


def born_on() -> Column:
    """Return 1 January of the birth year, or null if it is outside the nanosecond timestamp range."""
    return F.when(
        F.col("birth_date").between(*_PORTABLE_YEARS),
        F.make_date("birth_date", F.lit(1), F.lit(1)),
    )


@dataclass(frozen=True)
class AgeBands:
    """Age bands defined by strictly increasing ``edges``; lower bounds are inclusive, upper bounds exclusive."""

    edges: tuple[int, ...]
    last_label: str | None = None

    def __post_init__(self) -> None:
        if not 2 <= len(self.edges) <= _MAX_EDGES or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"Age bands need 2 to {_MAX_EDGES} rising edges, not {self.edges}"
            )

    @property
    def labels(self) -> list[str]:
        """The band labels in ascending age order."""
        labels = [f"{low}-{high - 1}" for low, high in pairwise(self.edges)]
        return [*labels[:-1], self.last_label or labels[-1]]

    def position(self, age: Column) -> Column:
        """Return the 1-based band index for an age, or null if it is out of range."""
        band = F.when(age < self.edges[0], None)
        for position, upper_edge in enumerate(self.edges[1:], start=1):
            band = band.when(age < upper_edge, position)
        return band

    def label_at(self, position: Column) -> Column:
        """Return the band label at a 1-based index."""
        return F.get(F.lit(self.labels), position - 1)

    def label(self, age: Column) -> Column:
        """Return the band label for an age, or null if it is out of range."""
        return self.label_at(self.position(age))


# Age bands for the published report, and the extended set for the exploratory study.
REPORT_BANDS = AgeBands((17, 25, 30, 35, 40, 45, 50, 55))
STUDY_BANDS = AgeBands(
    (17, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80, 85, 90, 100), last_label="90+"
)
