"""A slow, independent reading of search pages with Python's ElementTree.

Used only by the tests, as a brute-force check of the Spark page jobs.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

ROOT = "ItemSearchResponse"
_INT = re.compile(r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$")


def parse_int(text, lo, hi):
    if text is None:
        return None
    m = _INT.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if lo <= v <= hi else None


def first_text(parent, path):
    el = parent.find(path) if parent is not None else None
    if el is None:
        return None
    return "".join(el.itertext()) if len(el) else (el.text or "")


def artist(item):
    for attrs in item.findall("ItemAttributes"):
        for child in attrs:
            if child.tag in ("Artist", "Author"):
                return child.text or ""
    return None


def read_page(body):
    """(status, reason, items) for one page body."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "quarantined", "malformed", []
    if root.tag != ROOT:
        return "quarantined", "wrong_root", []
    items = [it for items in root.findall("Items") for it in items.findall("Item")]
    out = []
    for pos, item in enumerate(items, start=1):
        tracks = item.find("Tracks")
        discs = tracks.findall("Disc") if tracks is not None else []
        kept = 0
        for d in discs:
            if d.find("Track") is None:
                break
            kept += 1
        usable = kept > 0
        kept_tracks = []
        for ds, d in enumerate(discs[:kept], start=1):
            for ts, t in enumerate(d.findall("Track"), start=1):
                kept_tracks.append((ds, ts, d.get("Number"), t.get("Number"), title_as_read(t)))
        out.append(
            {
                "position": pos,
                "asin": first_text(item, "ASIN"),
                "artist": artist(item),
                "title": first_text(item, "ItemAttributes/Title"),
                "label": first_text(item, "ItemAttributes/Label"),
                "new_cents": parse_int(first_text(item, "OfferSummary/LowestNewPrice/Amount"), -(2**63), 2**63 - 1),
                "used_cents": parse_int(first_text(item, "OfferSummary/LowestUsedPrice/Amount"), -(2**63), 2**63 - 1),
                "declared_discs": parse_int(first_text(item, "ItemAttributes/NumberOfDiscs"), -(2**31), 2**31 - 1),
                "usable": usable,
                "kept_discs": kept if usable else 0,
                "dropped_discs": len(discs) - (kept if usable else 0),
                "tracks": kept_tracks if usable else [],
            }
        )
    if not any(i["usable"] for i in out):
        return "quarantined", "no_usable_item", out
    return "ok", None, out


_STRICT = re.compile(r"[+-]?[0-9]+")


def strict_int(text):
    if text is None or not _STRICT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v <= 2**31 - 1 else None


def title_as_read(track):
    """The whole text of a track, that of child elements included."""
    return "".join(track.itertext()) or None


def item_discs(item):
    tracks = item.find("Tracks")
    discs = tracks.findall("Disc") if tracks is not None else []
    kept = []
    for d in discs:
        if d.find("Track") is None:
            break
        kept.append(d)
    return kept


def reasons(item, fields):
    """The rules a usable item breaks, by name."""
    out = set()
    asin = fields["asin"]
    if asin is None or asin == "":
        out.add("missing_asin")
    elif len(asin.rstrip(" ")) > 10:
        out.add("asin_too_long")
    for name in ("artist", "title", "label"):
        v = fields[name]
        if v is None or v == "":
            out.add(f"missing_{name}")
        elif len(v) > 100:
            out.add(f"{name}_too_long")
    for name, col in (("new", "new_cents"), ("used", "used_cents")):
        v = fields[col]
        if v is None or v < 0 or v > 999_999:
            out.add(f"bad_{name}_price")
    discs = item_discs(item)
    numbers = [strict_int(d.get("Number")) for d in discs]
    if any(n is None or n <= 0 for n in numbers):
        out.add("bad_disc_number")
    if len(set(numbers)) != len(numbers):
        out.add("duplicate_disc_number")
    for d in discs:
        keys = []
        for t in d.findall("Track"):
            n = strict_int(t.get("Number"))
            title = title_as_read(t)
            if n is None or n <= 0:
                out.add("bad_track_number")
            if title is None or title == "":
                out.add("missing_track_title")
            elif len(title) > 100:
                out.add("track_title_too_long")
            keys.append((n, title))
        if len(set(keys)) != len(keys):
            out.add("duplicate_track")
    return out


def decide(pages, stored_keys):
    """Status and reasons of every item of ``pages``.

    ``pages`` is a list of (page_id, file_path, fetched_at, body), one per
    page id; items are decided in load order (fetch time, file, page id,
    position) and the first valid item per ASIN wins unless it is stored.
    """
    items = []
    for page_id, file_path, fetched_at, body in pages:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        if root.tag != ROOT:
            continue
        parsed = read_page(body)[2]
        elements = [it for items_el in root.findall("Items") for it in items_el.findall("Item")]
        for fields, element in zip(parsed, elements):
            items.append(((fetched_at, file_path, page_id, fields["position"]), page_id, fields, element))
    taken = set(stored_keys)
    out = {}
    for _, page_id, fields, element in sorted(items, key=lambda x: x[0]):
        key = (page_id, fields["position"])
        if not fields["usable"]:
            out[key] = ("skipped", ())
            continue
        broken = reasons(element, fields)
        if broken:
            out[key] = ("rejected", tuple(sorted(broken)))
            continue
        asin = fields["asin"].rstrip(" ")
        if asin in taken:
            out[key] = ("rejected", ("duplicate_asin",))
        else:
            taken.add(asin)
            out[key] = ("accepted", ())
    return out


def accepted_rows(pages, decisions):
    """The cd, disc and track rows the load adds for accepted items."""
    cds, discs, tracks = [], [], []
    for page_id, _, _, body in pages:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        if root.tag != ROOT:
            continue
        elements = [it for items_el in root.findall("Items") for it in items_el.findall("Item")]
        for fields, element in zip(read_page(body)[2], elements):
            if decisions.get((page_id, fields["position"]), ("",))[0] != "accepted":
                continue
            asin = fields["asin"].rstrip(" ")
            cds.append((asin, fields["artist"], fields["label"], fields["title"], fields["used_cents"], fields["new_cents"]))
            for d in item_discs(element):
                n = strict_int(d.get("Number"))
                discs.append((asin, n))
                for t in d.findall("Track"):
                    tracks.append((asin, n, title_as_read(t), strict_int(t.get("Number"))))
    return cds, discs, tracks
