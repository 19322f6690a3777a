"""A writer for small .xlsx files and a simple, unoptimised reference reader for validating the Spark jobs."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EPOCHS = {False: datetime(1899, 12, 30), True: datetime(1904, 1, 1)}
STYLES_XML = (
    f'<styleSheet {SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]&quot;reais&quot; 0.00"/></numFmts><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


class RawCell(str):
    """Raw cell XML, written verbatim after the cell's address attribute."""


def _build_relationships_xml(relationships: list[tuple[str, str, str]]) -> str:
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def workbook(
    sheets: dict[str, list[list]], date1904: bool = False, inline: bool = False
) -> bytes:
    """Build an .xlsx file from `sheets`, numbering the worksheet parts in reverse order."""
    shared_strings = []

    def serialize_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return f's="2"><v>{(value - EPOCHS[date1904]) / timedelta(days=1)}</v>'
        if not isinstance(value, str):
            return f's="4"><v>{value}</v>'
        if inline:
            return f't="inlineStr"><is><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></is>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def serialize_row(row_no: int, values: list) -> str:
        cells = (
            f'<c r="{chr(65 + col_index)}{row_no}" {serialize_cell(v)}</c>'
            for col_index, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts, sheet_elements = {}, []
    relationships = [
        ("s", "styles", "styles.xml"),
        ("t", "sharedStrings", "/xl/sharedStrings.xml"),
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            serialize_row(row_no, values)
            for row_no, values in enumerate(rows, 1)
            if values
        )
        parts[f"xl/{part}"] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_elements.append(f'<sheet name="{name}" r:id="r{index}"/>')
        relationships.append((f"r{index}", "worksheet", part))
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            [("w", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
            f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
        ),
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def _get_inner_text(node, tag: str) -> str:
    return "".join(
        text.data
        for element in node.getElementsByTagName(tag)
        for text in element.childNodes
    )


def _round_decimal(value: object, precision: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value)):
        return None
    return Decimal(str(value)).quantize(Decimal(precision), ROUND_HALF_UP)


class ReferenceWorkbook:
    """In-memory workbook. `tabs` maps sheet names to cells keyed by (row, column), or is None for unreadable files."""

    def __init__(self, content: bytes | None):
        self.tabs = None
        if not zipfile.is_zipfile(io.BytesIO(content or b"")):
            return
        archive = zipfile.ZipFile(io.BytesIO(content))

        def find_elements(part: str, tag: str) -> list:
            return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            [
                _get_inner_text(item, "t")
                for item in find_elements("xl/sharedStrings.xml", "si")
            ]
            if has_shared_strings
            else []
        )
        relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
            for rel in relationships
        }
        self.epoch = EPOCHS[
            find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
            in ("1", "true")
        ]
        self.tabs, self.date_styled = {}, set()
        for sheet in find_elements("xl/workbook.xml", "sheet"):
            cells = self.tabs[sheet.getAttribute("name")] = {}
            for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
                address = cell.getAttribute("r")
                cell_type = cell.getAttribute("t")
                raw_value = _get_inner_text(cell, "v")
                letters, digits = re.fullmatch(r"(\D+)(\d+)", address).groups()
                position = int(digits), sum(
                    (ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters))
                )
                if cell_type in ("s", "str", "inlineStr"):
                    cells[position] = (
                        shared_strings[int(raw_value)]
                        if cell_type == "s"
                        else raw_value or _get_inner_text(cell, "t")
                    )
                elif raw_value and cell_type != "e":
                    cells[position] = float(raw_value)
                    if cell.getAttribute("s") in ("1", "2", "3"):
                        self.date_styled.add((sheet.getAttribute("name"), *position))

    def moment(self, value: float | str) -> datetime:
        if isinstance(value, float):
            return self.epoch + timedelta(seconds=round(value * 86400))
        if re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", value.strip()):
            return datetime.fromisoformat(value.strip())
        if re.fullmatch(r"\d\d?/\d\d?/\d{4}", value.strip()):
            return datetime.strptime(value.strip(), "%m/%d/%Y")
        raise ValueError(value)

    def columns(self, sheet_name: str, header: str) -> list[int]:
        return [
            col
            for (row, col), value in self.tabs[sheet_name].items()
            if row == 1 and str(value).strip() == header
        ]

    def entries(
        self, sheet_name: str, headers: dict[str, str]
    ) -> str | dict[int, tuple]:
        """Return a sheet's (ts, category, item, quantity, amount) tuples keyed by row number, or an error code."""
        if self.tabs is None:
            return "unreadable"
        if sheet_name not in self.tabs:
            return "missing_sheet"
        columns = {
            field: self.columns(sheet_name, header) for field, header in headers.items()
        }
        if any(len(matches) != 1 for matches in columns.values()):
            return "bad_header"
        entries = {}
        for row_no in {row for row, _ in self.tabs[sheet_name] if row > 1}:
            cells = {
                field: self.tabs[sheet_name].get((row_no, matches[0]), "")
                for field, matches in columns.items()
            }
            non_blank = {
                field: value for field, value in cells.items() if str(value).strip()
            }
            try:
                ts = self.moment(non_blank["date"]) if "date" in non_blank else None
            except (ValueError, OverflowError):
                return "bad_date"
            if non_blank:
                measures = _round_decimal(
                    non_blank.get("quantity"), "0.001"
                ), _round_decimal(non_blank.get("amount"), "0.01")
                entries[row_no] = (
                    ts,
                    non_blank.get("category"),
                    non_blank.get("item"),
                    *measures,
                )
        return entries
