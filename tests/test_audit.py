"""High-water-mark audits equal a day-by-day simulation of the load runs written in plain Python."""

from __future__ import annotations

from shoplake.jobs import audit


def simulate(uploads):
    """Run one load per landing day in order; each loads uploads landed by then above its feed's mark."""
    per_day, loaded = {}, set()
    for feed in sorted({u["feed"] for u in uploads}):
        mine = [u for u in uploads if u["feed"] == feed]
        mark = None
        for day in sorted({u["landed_at"].date() for u in mine}):
            before = mark
            visible = [u for u in mine if u["landed_at"].date() <= day and id(u) not in loaded]
            taken = [u for u in visible if before is None or u["event_date"] > before]
            for u in taken:
                loaded.add(id(u))
            if taken:
                mark = max([u["event_date"] for u in taken] + ([before] if before else []))
            folders = {u["event_date"] for u in taken if u["landed_at"].date() == day}
            per_day[(feed, day)] = (before, mark, len(folders))
    return per_day, loaded


def test_marks_and_lost_files_match_simulation(spark, tiny_root):
    files = audit.landed_files(spark, tiny_root).collect()
    uploads = [r.asDict() for r in files]
    per_day, loaded = simulate(uploads)
    got = {(r.feed, r.landing_day): (r.mark_before, r.mark_after, r.folders_loaded)
           for r in audit.high_water_marks(spark, tiny_root).collect()}
    assert got == per_day

    lost_names = {}
    for u in uploads:
        lost_names.setdefault((u["feed"], u["file_name"]), []).append(id(u) in loaded)
    want_lost = {k for k, flags in lost_names.items() if not any(flags)}
    got_lost = {(r.feed, r.file_name) for r in audit.late_partition_audit(spark, tiny_root).collect()}
    assert got_lost == want_lost
