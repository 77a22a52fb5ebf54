"""A plain-Python reading of extract lines, line by line, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

HEADER = {"Id_cliente": "customer_id", "Edad": "age", "Genero": "gender", "Venta_total": "total_spend",
          "N_Compras": "purchase_count", "FechaCompra": "purchase_date", "MontoCompra": "amount",
          "MetodoPago": "payment_id", "Tiempo": "session_seconds", "Navegador": "channel_id",
          "Boletin": "newsletter", "Vale": "voucher"}
COLUMNS = list(HEADER.values())
MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
INT_BOUNDS = {"customer_id": 2 ** 63}
SMALL = 2 ** 15
ALLOWED = {"gender": {0, 1}, "payment_id": {0, 1, 2}, "channel_id": {0, 1, 2, 3, 4}, "newsletter": {0, 1},
           "voucher": {0, 1}}
WS = " \t\n\r\f\v"


def parse_int(text, column):
    if not re.fullmatch(r"-?[0-9]+(\.0+)?", text):
        return None
    value = int(text.split(".")[0])
    bound = INT_BOUNDS.get(column, SMALL)
    return value if -bound <= value < bound else None


def parse_money(text, scale):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** (12 - scale) else None


def parse_date(text):
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})", text)
    if not m:
        return None
    day, month, yy = (int(g) for g in m.groups())
    year = 1900 + yy if yy >= 69 else 2000 + yy
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def parse(column, text):
    if column == "purchase_date":
        return parse_date(text)
    if column == "total_spend":
        return parse_money(text, 2)
    if column == "amount":
        return parse_money(text, 3)
    return parse_int(text, column)


def strip_cr(text):
    return text[:-1] if text.endswith("\r") else text


def read_lines(rows):
    """rows: (line_id, file_name, line_no, text).  Yields one dict per data line with
    'texts' (bound, cleaned strings or None), 'bound', 'values' and 'reasons'."""
    headers = {f: strip_cr(t).split(";") for _, f, n, t in rows if n == 1}
    for line_id, file_name, line_no, text in rows:
        line = strip_cr(text)
        if line_no == 1 or line == "":
            continue
        fields = line.split(";")
        header = headers.get(file_name)
        bound = header is not None and len(fields) == 12 and all(h in header for h in HEADER)
        texts, values, reasons = {}, {}, []
        if bound:
            for name, column in HEADER.items():
                raw = fields[header.index(name)].strip(WS)
                texts[column] = None if raw in MISSING else raw
            for column in COLUMNS:
                t = texts[column]
                values[column] = None if t is None else parse(column, t)
                if t is None:
                    reasons.append(f"null:{column}")
                elif values[column] is None:
                    reasons.append(f"type:{column}")
            for column, allowed in ALLOWED.items():
                if values[column] is not None and values[column] not in allowed:
                    reasons.append(f"domain:{column}")
            v = values
            if v["age"] is not None and not 18 <= v["age"] <= 100:
                reasons.append("range:age")
            for c in ("total_spend", "amount", "session_seconds"):
                if v[c] is not None and v[c] <= 0:
                    reasons.append(f"range:{c}")
            if v["purchase_count"] is not None and v["purchase_count"] < 1:
                reasons.append("range:purchase_count")
            if v["purchase_date"] is not None and v["purchase_date"].year != 2021:
                reasons.append("range:purchase_date")
        else:
            texts = {c: None for c in COLUMNS}
            values = {c: None for c in COLUMNS}
            reasons = ["fields"]
        yield {"file_name": file_name, "line_no": line_no, "texts": texts, "bound": bound, "values": values,
               "reasons": sorted(set(reasons))}
