"""Study workbook template: sheet names, column definitions and plausible value ranges."""

from enum import StrEnum
from typing import NamedTuple

CHECKLIST_SHEET = "Checklist"

# The data sheets of a workbook, in workbook order.
DATA_SHEETS = (
    "AnimalCharacteristics",
    "ExperimentalDesign",
    "FeedComponents",
    "GreenFeedPelletComponents",
    "IntakePerDay",
    "IntakeIntraday",
    "DietNutrientComposition",
    "Digestibility",
    "Milk",
    "BodyWeight",
    "GreenFeedSettings",
    "GreenFeedDataFileReference",
    "GreenFeedGasMeasurement",
    "RespirationChamberSettings",
    "RespirationChamberMeasurement",
)
CHECKLIST_COLUMNS = tuple(sheet.lower() for sheet in DATA_SHEETS)

# Checklist statuses that mark a sheet as done.
COMPLETED = "Completed"
NOT_RELEVANT = "Not relevant"
FINAL_STATUSES = (COMPLETED, NOT_RELEVANT)

FEEDER_SHEET = "GreenFeedGasMeasurement"
CHAMBER_SHEET = "RespirationChamberMeasurement"
NUTRIENT_SHEET = "DietNutrientComposition"
RECIPE_SHEETS = ("FeedComponents", "GreenFeedPelletComponents")
SETTINGS_SHEETS = ("GreenFeedSettings", "RespirationChamberSettings")

# Fiber assays: the prefix "a" means amylase-treated and the suffix "om" ash-free.
FIBER_CODES = ("ADF", "aADF", "ADFom", "aADFom", "NDF", "aNDF", "NDFom", "aNDFom")

# A measurement is plausible if it is above 0 and at most this value.
UPPER_LIMITS = {
    "ch4": 1500,
    "co2": 30000,
    "dmi_kg": 50,
    "milk_kg": 100,
    "fat_pct": 15,
    "protein_pct": 15,
    "lactose_pct": 15,
    "weight_kg": 1500,
    "digestibility_pct": 100,
    "amount": 100,
    "factor": 2,
}


class ColumnType(StrEnum):
    """The data type of a template column. ``INTEGER`` is 64-bit and ``COUNT`` is 32-bit."""

    TEXT = "text"
    ID = "id"
    DATE = "date"
    NUMBER = "number"
    INTEGER = "integer"
    COUNT = "count"
    BOOLEAN = "boolean"
    UTC_TIME = "utc_time"
    CLOCK_TIME = "clock_time"


class TemplateColumn(NamedTuple):
    """A sheet column: its normalised header, its name in the pooled table, and its data type."""

    header: str
    name: str
    kind: ColumnType = ColumnType.TEXT


_ANIMAL = TemplateColumn("animalid", "animal_id", ColumnType.ID)
_DATE = TemplateColumn("date", "record_date", ColumnType.DATE)
_DEVICE = TemplateColumn("deviceid", "device_id")

SETTINGS_COLUMNS = (
    _DEVICE,
    _DATE,
    TemplateColumn("parameter", "parameter"),
    TemplateColumn("setting", "setting"),
)

# Sheets that are read from the submitted XLSX files.
WORKBOOK_TEMPLATE = {
    "AnimalCharacteristics": (
        _ANIMAL,
        TemplateColumn("sex", "sex"),
        TemplateColumn("breed", "breed"),
        TemplateColumn("birthdate", "birth_date", ColumnType.DATE),
    ),
    "Milk": (
        _ANIMAL,
        _DATE,
        TemplateColumn("milkkg", "milk_kg", ColumnType.NUMBER),
        TemplateColumn("fatpct", "fat_pct", ColumnType.NUMBER),
        TemplateColumn("proteinpct", "protein_pct", ColumnType.NUMBER),
        TemplateColumn("lactosepct", "lactose_pct", ColumnType.NUMBER),
    ),
    "BodyWeight": (
        _ANIMAL,
        _DATE,
        TemplateColumn("weightkg", "weight_kg", ColumnType.NUMBER),
    ),
}

# Sheets that are ingested as raw text rows, with a full snapshot per revision.
REVISION_TEMPLATE = {
    "BodyWeight": WORKBOOK_TEMPLATE["BodyWeight"],
    "Digestibility": (
        _ANIMAL,
        _DATE,
        TemplateColumn("nutrient", "nutrient"),
        TemplateColumn("method", "method_name"),
        TemplateColumn("percent", "digestibility_pct", ColumnType.NUMBER),
    ),
    "GreenFeedSettings": SETTINGS_COLUMNS,
    "GreenFeedDataFileReference": (_DEVICE, TemplateColumn("filename", "file_name")),
    "RespirationChamberSettings": SETTINGS_COLUMNS,
}

CHECKLIST_TEMPLATE = {
    CHECKLIST_SHEET: tuple(TemplateColumn(name, name) for name in CHECKLIST_COLUMNS)
}

Template = dict[str, tuple[TemplateColumn, ...]]


def _columns(**column_types: ColumnType) -> tuple[TemplateColumn, ...]:
    headers = {
        name: _DATE.header if name == _DATE.name else name.replace("_", "")
        for name in column_types
    }
    return tuple(
        TemplateColumn(headers[name], name, column_type)
        for name, column_type in column_types.items()
    )


# Source sheets for each pooled table.
POOLED_SHEETS = {
    "animals": ("AnimalCharacteristics",),
    "trial_periods": ("ExperimentalDesign",),
    "diet_entries": (*RECIPE_SHEETS, NUTRIENT_SHEET),
    "intake_records": ("IntakePerDay", "IntakeIntraday"),
    "production_records": ("Milk", "BodyWeight"),
    "gas_measurements": (FEEDER_SHEET, CHAMBER_SHEET),
}

# Columns that contributors fill in on the source sheets of each pooled table.
POOLED_COLUMNS = {
    "animals": _columns(
        animal_id=ColumnType.INTEGER,
        ear_tag=ColumnType.TEXT,
        rfid=ColumnType.TEXT,
        sex=ColumnType.TEXT,
        breed=ColumnType.TEXT,
        birth_date=ColumnType.DATE,
        treatment_group=ColumnType.TEXT,
        remarks=ColumnType.TEXT,
    ),
    "trial_periods": _columns(
        treatment_group=ColumnType.TEXT,
        period_start=ColumnType.DATE,
        period_end=ColumnType.DATE,
        treatment=ColumnType.TEXT,
        diet_code=ColumnType.TEXT,
        housing=ColumnType.TEXT,
        intake_method=ColumnType.TEXT,
    ),
    "diet_entries": _columns(
        diet_code=ColumnType.TEXT, component=ColumnType.TEXT, amount=ColumnType.NUMBER
    ),
    "intake_records": _columns(
        animal_id=ColumnType.INTEGER,
        record_date=ColumnType.DATE,
        fed_at=ColumnType.UTC_TIME,
        dmi_kg=ColumnType.NUMBER,
    ),
    "production_records": _columns(
        animal_id=ColumnType.INTEGER,
        record_date=ColumnType.DATE,
        milk_kg=ColumnType.NUMBER,
        fat_pct=ColumnType.NUMBER,
        protein_pct=ColumnType.NUMBER,
        lactose_pct=ColumnType.NUMBER,
        weight_kg=ColumnType.NUMBER,
    ),
    "gas_measurements": _columns(
        animal_id=ColumnType.INTEGER,
        device_id=ColumnType.TEXT,
        measured_at=ColumnType.UTC_TIME,
        duration_s=ColumnType.COUNT,
        ch4=ColumnType.NUMBER,
        co2=ColumnType.NUMBER,
        airflow=ColumnType.NUMBER,
        reviewer_ok=ColumnType.BOOLEAN,
        source_file=ColumnType.TEXT,
        file_time=ColumnType.CLOCK_TIME,
        uploaded_at=ColumnType.UTC_TIME,
    ),
}

# All data sheets as issued to contributors. Their headers are a superset of the two partial templates above.
_POOLED_COLUMNS_BY_SHEET = {
    sheet: POOLED_COLUMNS[table]
    for table, sheets in POOLED_SHEETS.items()
    for sheet in sheets
}
FULL_TEMPLATE = {
    sheet: (REVISION_TEMPLATE | _POOLED_COLUMNS_BY_SHEET)[sheet]
    for sheet in DATA_SHEETS
}
UNPOOLED_SHEETS = tuple(
    sheet for sheet in DATA_SHEETS if sheet not in _POOLED_COLUMNS_BY_SHEET
)
