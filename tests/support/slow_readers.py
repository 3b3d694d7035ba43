"""Naive reference readers for CSV files and simple workbooks, independent of the library code."""

import html
import io
import re
import unicodedata
import zipfile
from datetime import date, timedelta


def decode(content: bytes) -> tuple[str, str]:
    for encoding in ("utf-8", "cp1258", "latin-1"):
        text = content.decode(encoding, errors="ignore")
        if text.encode(encoding) == content:
            break
    if encoding == "utf-8" and text.startswith("\ufeff"):
        return text[1:], "utf-8-sig"
    return (
        unicodedata.normalize("NFC", text) if encoding == "cp1258" else text
    ), encoding


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text character by character. Return None if a quoted field is unterminated."""
    records, fields, state = [], [""], "line start"
    for token in re.findall(r"\r\n|.", text, re.DOTALL):
        if state == "quoted" and token == '"':
            state = "after quote"
        elif state == "quoted" or (state == "after quote" and token == '"'):
            fields[-1], state = fields[-1] + token, "quoted"
        elif token == '"' and state.endswith("start"):
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token.endswith("\n"):
            records += [fields] * (state != "line start")
            fields, state = [""], "line start"
        else:
            fields[-1], state = fields[-1] + token, "plain"
    return None if state == "quoted" else records + [fields] * (state != "line start")


def parse_workbook_sheets(content: bytes) -> dict[str, list[dict[str, str]]] | None:
    """Return each sheet's non-empty rows as dicts mapping column letter to cell text.

    Return None if the content is not a workbook. Only the sample data workbooks are supported,
    where cell styles 1 and 2 are date formats.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: archive.read(name).decode(errors="replace") for name in archive.namelist()
    }

    def find_inner_xml(tag: str, xml: str) -> list[str]:
        return re.findall(rf"<{tag}(?: [^>]*[^/])?>(.*?)</{tag}>", xml, re.DOTALL)

    def extract_text(tag: str, xml: str) -> str:
        return html.unescape("".join(find_inner_xml(tag, xml)))

    shared_strings = [
        extract_text("t", item)
        for item in find_inner_xml("si", parts.get("xl/sharedStrings.xml", ""))
    ]

    def parse_cell(attributes: str, body: str) -> str:
        value = extract_text("v", body)
        if 't="s"' in attributes:
            return shared_strings[int(value)]
        if 't="b"' in attributes:
            return ["False", "True"][int(value)]
        if re.search('s="[12]"', attributes):
            return str(date(1899, 12, 30) + timedelta(int(float(value))))
        return "" if 't="e"' in attributes else value or extract_text("t", body)

    def parse_sheet(rel_id: str) -> list[dict[str, str]]:
        rels_xml = parts["xl/_rels/workbook.xml.rels"]
        sheet_xml = parts[
            "xl/"
            + re.search(rf'Id="{rel_id}"[^>]*Target="(?:/xl/)?([^"]*)"', rels_xml)[1]
        ]
        cell_pattern = re.compile(r'<c r="([A-Z]+)\d+"([^>/]*)>(.*?)</c>', re.DOTALL)
        rows = [
            {
                column: parse_cell(*cell)
                for column, *cell in cell_pattern.findall(row)
                if parse_cell(*cell)
            }
            for row in find_inner_xml("row", sheet_xml)
        ]
        return [row for row in rows if row]

    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="([^"]*)"', parts["xl/workbook.xml"]
    )
    return {html.unescape(name): parse_sheet(rel_id) for name, rel_id in sheets}
