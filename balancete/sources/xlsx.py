"""Extract raw cells from .xlsx files inside a task, the only step that Spark cannot do natively.

Interpreting headers, dates and amounts is left to downstream code. The module imports nothing from the
package, so it is serialized with the task and does not need to be installed on the executors.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

# Sentinel that selects the first sheet regardless of its name. Excel does not allow asterisks in sheet names.
FIRST_SHEET = "*"

SMALL_PART_BYTES = 2**18
ROWS_PER_BLOCK = 1_000
ROWS_PER_BATCH = 20_000

# `text` is always set. For numbers it is the shortest representation, without Excel's floating-point noise.
CELL_TYPE = pa.struct(
    [("text", pa.string()), ("number", pa.float64()), ("date_styled", pa.bool_())]
)
BLOCK_SCHEMA = pa.schema(
    [
        ("wanted", pa.string()),
        ("error", pa.string()),
        ("sheet_name", pa.string()),
        ("date1904", pa.bool_()),
        ("headers", pa.list_(pa.string())),
        (
            "rows",
            pa.list_(
                pa.struct(
                    [("row_no", pa.int32()), ("cells", pa.map_(pa.int32(), CELL_TYPE))]
                )
            ),
        ),
    ]
)

# From the Office Open XML standard: the built-in date and time formats, the parts of a custom format
# that are not placeholders, and the escape sequence for characters that XML cannot represent.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

Cell = tuple[str, float | None, bool]
SheetRow = tuple[int, list[tuple[int, Cell]]]


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number


class _Workbook:
    """Reader for an .xlsx archive, holding the metadata, strings and styles shared by its sheets."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._related("")["officeDocument"]
        parts = self._related(workbook_part)
        root = self._parse(workbook_part)
        self.ns = root.tag.removesuffix("workbook")
        self.value_tag = f"{self.ns}v"
        self.date1904 = any(
            e.get("date1904") in ("1", "true")
            for e in root.iter(f"{self.ns}workbookPr")
        )
        self.tabs = {
            sheet.get("name"): parts[value]
            for sheet in root.iter(f"{self.ns}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        shared_strings = (
            self._elements(parts["sharedStrings"], f"{self.ns}si")
            if "sharedStrings" in parts
            else ()
        )
        self.strings = [self._text(item) for item in shared_strings]
        self.date_styles = (
            self._date_styles(self._parse(parts["styles"]))
            if "styles" in parts
            else set()
        )

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _related(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _text(self, item: ElementTree.Element) -> str:
        """Concatenate and unescape a string's text runs, excluding phonetic hints."""
        runs = (item, *item.findall(f"{self.ns}r"))
        text = "".join([run.findtext(f"{self.ns}t", "") for run in runs])
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _date_styles(self, styles: ElementTree.Element) -> set[str]:
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind(f"{self.ns}numFmts/{self.ns}numFmt"):
            placeholders = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date[int(custom_format.get("numFmtId"))] = any(
                letter in placeholders for letter in "ymdhs"
            )
        formats = styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf")
        return {
            str(index)
            for index, xf in enumerate(formats)
            if is_date.get(int(xf.get("numFmtId", 0)))
        }

    def _cell(self, cell: ElementTree.Element) -> Cell | None:
        """Return a cell's stored value (the cached result for a formula), or None for empty and error cells."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{self.ns}is")
            return None if inline is None else (self._text(inline), None, False)
        value = cell.findtext(self.value_tag)
        if not value or cell_type == "e":
            return None
        if cell_type == "n":
            try:
                number = float(value)
            except ValueError:
                return value, None, False
            return (
                repr(number).removesuffix(".0"),
                number,
                cell.get("s", "0") in self.date_styles,
            )
        if cell_type == "b":
            value = "TRUE" if value == "1" else "FALSE"
        return self.strings[int(value)] if cell_type == "s" else value, None, False

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield `tag` elements, parsing small parts at once for speed and large ones incrementally to save memory."""
        if self.archive.getinfo(part).file_size < SMALL_PART_BYTES:
            yield from self._parse(part).iter(tag)
            return
        for _, element in ElementTree.iterparse(self.archive.open(part)):
            if element.tag == tag:
                yield element
                element.clear()

    def rows(self, sheet_name: str) -> Iterator[SheetRow]:
        """Yield a sheet's non-empty rows with their 1-based row and column numbers."""
        row_no = 0
        for row in self._elements(self.tabs[sheet_name], f"{self.ns}row"):
            row_no = int(row.get("r", row_no + 1))
            col_no = 0
            cells = {}
            for cell in row:
                address = cell.get("r")
                col_no = _column_number(address) if address else col_no + 1
                if value := self._cell(cell):
                    cells[col_no] = value
            if cells:
                if min(row_no, *cells) < 1 or row_no > 2**20 or max(cells) > 2**14:
                    raise ValueError(
                        f"row {row_no} has a cell outside the spreadsheet grid"
                    )
                yield row_no, list(cells.items())


def _error_fields(error: Exception) -> dict:
    return {"error": f"{type(error).__name__}: {error}"}


def _iter_sheet_blocks(
    book: _Workbook, wanted: str, headers_only: bool
) -> Iterator[dict]:
    sheet_name = next(iter(book.tabs), None) if wanted == FIRST_SHEET else wanted
    if sheet_name not in book.tabs:
        yield {"wanted": wanted}
        return
    metadata = {
        "wanted": wanted,
        "sheet_name": sheet_name,
        "date1904": book.date1904,
        "headers": [],
    }
    rows = []
    try:
        for row_no, cells in book.rows(sheet_name):
            if row_no == 1:
                header = {
                    col_no: text
                    for col_no, (text, number, _) in cells
                    if number is None
                }
                metadata["headers"] = [
                    header.get(col_no)
                    for col_no in range(1, max(header, default=0) + 1)
                ]
            elif headers_only:
                break
            else:
                rows.append((row_no, cells))
            if len(rows) == ROWS_PER_BLOCK:
                yield {**metadata, "rows": rows}
                rows = []
    except Exception as error:
        yield metadata | _error_fields(error)
        return
    yield metadata
    if rows:
        yield {**metadata, "rows": rows}


def unpack(
    content: bytes | None, wanted: Sequence[str], headers_only: bool = False
) -> Iterator[dict]:
    """Yield blocks of rows as they are parsed, plus one metadata-only block, for each sheet in `wanted`.

    Uploads are untrusted and can be malformed in many ways, so failures are recorded in the metadata block's
    `error` field instead of failing the job. Callers must discard the earlier blocks of a failed sheet.
    Other sheets are unaffected unless the file cannot be opened at all.
    """
    try:
        book = _Workbook(content or b"")
    except Exception as error:
        yield from [{"wanted": name, **_error_fields(error)} for name in wanted]
        return
    for name in wanted:
        yield from _iter_sheet_blocks(book, name, headers_only)


def unpack_batches(
    batches: Iterable[pa.RecordBatch], wanted: Sequence[str], headers_only: bool
) -> Iterator[pa.RecordBatch]:
    """Explode the `file_bytes` column into one row per parsed block, repeating the other columns."""

    def build_batch(uploads: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
        columns = (
            uploads.columns + pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA).columns
        )
        return pa.RecordBatch.from_arrays(
            columns, uploads.schema.names + BLOCK_SCHEMA.names
        )

    for batch in batches:
        uploads = batch.drop_columns("file_bytes")
        upload_indices, blocks, row_count = [], [], 0
        for index, content in enumerate(batch["file_bytes"]):
            for block in unpack(content.as_py(), wanted, headers_only):
                upload_indices.append(index)
                blocks.append(block)
                row_count += 1 + len(block.get("rows", ()))
                if row_count >= ROWS_PER_BATCH:
                    yield build_batch(uploads.take(upload_indices), blocks)
                    upload_indices, blocks, row_count = [], [], 0
        if blocks:
            yield build_batch(uploads.take(upload_indices), blocks)
