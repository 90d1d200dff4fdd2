"""URL and site-path column functions.

All are native Spark expressions over whole columns; a null input gives a null output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site root that relative links of the crawled site are joined to.
SITE_ROOT = "https://www.statbase.example"
# Allowed crawl domain; its subdomains are allowed too.
SITE_DOMAIN = "statbase.example"
# Season given to current-season pages, whose URLs carry no season segment.
CURRENT_SEASON = "2024-2025"
# Season of the roster pages the player crawl visits.
ROSTER_SEASON = "2022-2023"

_SEASON_RE = r"^[0-9]{4}(-[0-9]{4})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url) -> Column:
    """The path of a URL: what follows the scheme and host, up to the first '?' or '#'."""
    return F.regexp_extract(_col(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)


def path_segments(path) -> Column:
    """A path split on '/', empty parts kept (a leading '/' gives an empty first part)."""
    return F.split(_col(path), "/", -1)


def link_id(c) -> Column:
    """The id part of a site path or href: the fourth '/'-part of values starting '/en/'.

    '/en/squads/ab12/Town-Stats' gives 'ab12'; '/en/squads/' gives ''; a value starting
    '/en/' with fewer parts gives null; any other value passes through unchanged.
    """
    c = _col(c)
    return F.when(c.startswith("/en/"), F.get(path_segments(c), 3)).otherwise(c)


def segment_after(path, marker: str, offset: int = 1) -> Column:
    """The path segment ``offset`` places after the first segment equal to ``marker``."""
    segs = path_segments(path)
    p = F.array_position(segs, F.lit(marker))
    return F.when(p > 0, F.get(segs, (p - 1 + offset).cast("int")))


def entity_id(path) -> Column:
    """The player key: the segment right after the first 'players' segment, else null."""
    return segment_after(path, "players")


def season_or_default(seg, default: str = CURRENT_SEASON) -> Column:
    """A season segment reading YYYY or YYYY-YYYY, else the given default season."""
    seg = _col(seg)
    return F.when(seg.rlike(_SEASON_RE), seg).otherwise(F.lit(default))


def keyed_season(path, marker: str, default: str = CURRENT_SEASON) -> Column:
    """'<segment after marker>##<season>' where the season is the following segment."""
    ident = segment_after(path, marker, 1)
    season = season_or_default(F.coalesce(segment_after(path, marker, 2), F.lit("")), default)
    return F.concat(ident, F.lit("##"), season)


def league_key(path, default: str = CURRENT_SEASON) -> Column:
    """League document key '<competition>##<season>' from a competition page path."""
    return keyed_season(path, "comps", default)


def club_key(path, default: str = CURRENT_SEASON) -> Column:
    """Club document key '<club id>##<season>' from a club page path."""
    return keyed_season(path, "squads", default)


def roster_url(path, season: str = ROSTER_SEASON, root: str = SITE_ROOT) -> Column:
    """Rewrite a club stats path into the absolute URL of the club's roster page.

    Every 'Stats' becomes 'Roster-Details' and '<season>/roster' is inserted after the club id:
    '/en/squads/ab12/Town-Stats' gives '<root>/en/squads/ab12/2022-2023/roster/Town-Roster-Details'.
    """
    segs = path_segments(F.replace(_col(path), F.lit("Stats"), F.lit("Roster-Details")))
    return F.concat(F.lit(root), F.array_join(F.array_insert(segs, 5, F.lit(f"{season}/roster")), "/"))


def absolute_url(href, root: str = SITE_ROOT) -> Column:
    """Join a relative link to the site root with exactly one slash."""
    return F.concat(F.lit(root + "/"), F.regexp_replace(_col(href), r"^/+", ""))


def canonical_url(url) -> Column:
    """Drop the fragment and sort the query parameters (empty ones dropped) as byte strings.

    Scheme, host, path and case are unchanged; the '?' goes when no parameter is left.
    """
    nofrag = F.substring_index(_col(url), "#", 1)
    qpos = F.instr(nofrag, "?")
    base = F.when(qpos > 0, F.substring(nofrag, F.lit(1), qpos - 1)).otherwise(nofrag)
    query = F.substring(nofrag, qpos + 1, F.length(nofrag))
    params = F.array_sort(F.filter(F.split(query, "&", -1), lambda p: p != ""))
    return F.when(
        (qpos > 0) & (F.size(params) > 0), F.concat(base, F.lit("?"), F.array_join(params, "&"))
    ).otherwise(base)


def url_host(url) -> Column:
    """Lower-case host: after '://' up to the next '/', '?', '#' or ':'; null without '://'."""
    u = _col(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?#:]*)", 1)))


def on_domain(host, domain: str = SITE_DOMAIN) -> Column:
    """True when a host is the domain or one of its subdomains; false for null hosts."""
    h = _col(host)
    return F.coalesce((h == F.lit(domain)) | h.endswith("." + domain), F.lit(False))


def link_target(href, root: str = SITE_ROOT) -> Column:
    """Where a page link leads, for a full crawl: the fragment dropped, a one-slash path
    joined to the root, absolute http(s) links kept, anything else null."""
    h = F.substring_index(_col(href), "#", 1)
    return (
        F.when(h.rlike(r"^/[^/]"), F.concat(F.lit(root), h))
        .when(h == "/", F.concat(F.lit(root), h))
        .when(F.lower(h).rlike(r"^https?://"), h)
    )
