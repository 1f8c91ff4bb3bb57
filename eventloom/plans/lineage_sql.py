"""Reference SQL for the expected output of the ``lineage`` jobs."""

_REFERENCED_IDS = "[ref.bpiId FOR ref IN payload.refs IF ref.bpiId IS NOT NULL]"


def _first_id(kind: str) -> str:
    predicate = f"ref.kind = '{kind}' AND ref.bpiId IS NOT NULL"
    return f"[ref.bpiId FOR ref IN payload.refs IF {predicate}][1]"


AMBIGUOUS_EVENTS = f"""
WITH named AS (
    SELECT DISTINCT partition_no, msg_offset, {_first_id("self")} AS self_id,
           [id FOR id IN list_concat({_REFERENCED_IDS}, [payload.bpiId]) IF id IS NOT NULL] AS ids
    FROM nested_events)
SELECT partition_no, msg_offset, ids[1] AS chosen_id, len(list_distinct(ids)) AS id_count, self_id,
       coalesce(self_id <> ids[1], false) AS misrouted
FROM named WHERE id_count > 1
"""

LINKED_GROUPS = f"""
WITH RECURSIVE named AS (SELECT DISTINCT {_REFERENCED_IDS} AS ids FROM nested_events),
spokes AS (SELECT ids[1] AS a, unnest(ids) AS b FROM named),
links AS (FROM spokes UNION SELECT b, a FROM spokes),
connected AS (
    SELECT a, a AS b FROM links
    UNION
    SELECT connected.a, links.b FROM connected JOIN links ON connected.b = links.a)
SELECT a AS bpi_id, min(b) AS group_id, count(*) AS group_size FROM connected GROUP BY a
"""

ANCESTRY = f"""
WITH RECURSIVE named AS (
    SELECT *, {_first_id("self")} AS bpi_id, {_first_id("parent")} AS parent FROM nested_events),
own AS (
    SELECT bpi_id, first(parent ORDER BY event_time, partition_no, msg_offset)
                       FILTER (parent IS NOT NULL) AS parent_id
    FROM named WHERE bpi_id IS NOT NULL GROUP BY bpi_id),
parents AS (
    FROM own
    UNION
    SELECT parent_id, NULL FROM own WHERE parent_id NOT IN (SELECT bpi_id FROM own)),
tree AS (
    SELECT bpi_id, bpi_id AS root_id, 0::BIGINT AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.bpi_id, root_id, depth + 1 FROM tree JOIN parents ON parent_id = tree.bpi_id)
SELECT bpi_id, parent_id, root_id, depth FROM parents LEFT JOIN tree USING (bpi_id)
"""
