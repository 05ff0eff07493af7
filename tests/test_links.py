"""Groups of linked entities against a plain search."""

import random
from collections import defaultdict

from reelhouse.operators.links import linked_entities
from reelhouse.plans import registry
from reelhouse.tables import ENTITY_MESSAGE_KEY, read_table


def _groups(rows):
    """Rows of the job's result from (entity type, entity id, topic, partition, offset)."""
    of_message, of_entity = defaultdict(set), defaultdict(set)
    for kind, name, *message in rows:
        of_message[tuple(message)].add((kind, name))
        of_entity[kind, name].add(tuple(message))
    out, seen = [], set()
    for entity in of_entity:
        if entity not in seen:
            group, todo = {entity}, [entity]
            while todo:
                for message in of_entity[todo.pop()]:
                    new = of_message[message] - group
                    group |= new
                    todo += new
            seen |= group
            least = min(group, key=lambda e: [x.encode() for x in e])
            n = len(set().union(*(of_entity[e] for e in group)))
            out += [(*e, *least, len(group), n) for e in group]
    return sorted(out)


def test_groups_of_chains_stars_and_single_entities(spark):
    r, rows = random.Random(6), []
    for k in range(400):  # a chain in random order of names, through messages of two entities
        rows += [("user", f"c{(k + d) * 271 % 401}", "chain", 0, k) for d in range(2)]
    rows += [("device", f"h{k}", "hot", 0, 1) for k in range(3000)]  # one message of very many entities
    rows += [(r.choice(["user", "order"]), r.choice("aAbé ") * r.randrange(1, 30), "mixed", r.randrange(9), r.randrange(60)) for _ in range(120)]
    rows += [("user", "lone", "x", 0, 0), ("user", "lone ", "x", 0, 1), *rows[:50]]
    found = linked_entities(spark.createDataFrame(rows, "entity_type string, entity_id string, topic string, kafka_partition int, kafka_offset long"))
    assert sorted(map(tuple, found.collect())) == _groups(rows)


def test_linked_entities_of_the_archive(spark, data_root):
    rows = read_table(spark, data_root, "entity_records").select(*ENTITY_MESSAGE_KEY).collect()
    assert sorted(map(tuple, registry.linked_entities(spark, data_root).collect())) == _groups(rows)
