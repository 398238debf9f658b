"""Building DIS PDUs byte by byte for tests (independent of the decoders)."""

from __future__ import annotations

import struct


def header(pdu_type: int, length: int, timestamp: int = 0, version: int = 6, exercise: int = 1, family: int = 1) -> bytes:
    return struct.pack(">BBBBIHBB", version, exercise, pdu_type, family, timestamp, length, 0, 0)


def entity_state(
    site=1, app=2, entity=3, force=1, etype=(1, 1, 39, 7, 2, 1, 0), alt=(1, 1, 39, 7, 2, 1, 0),
    vel=(0.0, 0.0, 0.0), loc=(0.0, 0.0, 0.0), ori=(0.0, 0.0, 0.0), appearance=0, dr=0,
    marking=b"", capabilities=0, params=(), timestamp=0, declared=None, pad=0,
) -> bytes:
    body = struct.pack(">HHHBB", site, app, entity, force, len(params))
    body += struct.pack(">BBHBBBB", *etype) + struct.pack(">BBHBBBB", *alt)
    body += struct.pack(">3f", *vel) + struct.pack(">3d", *loc) + struct.pack(">3f", *ori)
    body += struct.pack(">IB", appearance, dr) + bytes(range(1, 16))
    body += struct.pack(">3f3f", 0, 0, 0, 0, 0, 0)
    body += bytes([1]) + marking.ljust(11, b"\x00")[:11] + struct.pack(">I", capabilities)
    for rtype, data in params:
        body += bytes([rtype]) + data.ljust(15, b"\x00")[:15]
    body += b"\x00" * pad
    length = declared if declared is not None else 12 + len(body)
    return header(1, length, timestamp) + body


def fire(firing=(1, 2, 3), target=(1, 2, 4), munition=(1, 2, 5), event=(1, 2, 6), loc=(1.0, 2.0, 3.0),
         mtype=(2, 9, 225, 2, 1, 0, 0), warhead=1000, fuse=100, quantity=1, rate=0, vel=(1.0, 2.0, 3.0), rng=1500.0) -> bytes:
    body = struct.pack(">12H", *firing, *target, *munition, *event) + struct.pack(">I", 7)
    body += struct.pack(">3d", *loc) + struct.pack(">BBHBBBB", *mtype) + struct.pack(">4H", warhead, fuse, quantity, rate)
    body += struct.pack(">3f", *vel) + struct.pack(">f", rng)
    return header(2, 12 + len(body)) + body


def detonation(firing=(1, 2, 3), target=(1, 2, 4), exploding=(1, 2, 5), event=(1, 2, 6), vel=(4.0, 5.0, 6.0),
               loc=(7.0, 8.0, 9.0), mtype=(2, 9, 225, 2, 1, 0, 0), warhead=1000, fuse=100, quantity=1, rate=0,
               result=5) -> bytes:
    body = struct.pack(">12H", *firing, *target, *exploding, *event) + struct.pack(">3f", *vel)
    body += struct.pack(">3d", *loc) + struct.pack(">BBHBBBB", *mtype) + struct.pack(">4H", warhead, fuse, quantity, rate)
    body += struct.pack(">3f", 0, 0, 0) + struct.pack(">BBH", result, 0, 0)
    return header(3, 12 + len(body)) + body


def transmitter(entity=(1677, 1678, 169), radio=1, state=2, frequency=10_000_000_000, bandwidth=20000.0, power=35.0) -> bytes:
    body = struct.pack(">3HH", *entity, radio) + b"\x00" * 8 + struct.pack(">BBH", state, 0, 0)
    body += struct.pack(">3d3f", 0, 0, 0, 0, 0, 0) + struct.pack(">HH", 0, 0)
    body += struct.pack(">qff", frequency, bandwidth, power) + b"\x00" * 8 + struct.pack(">HHBBH", 0, 0, 0, 0, 0)
    return header(25, 12 + len(body), family=4) + body


def signal(entity=(1677, 1678, 169), radio=1, encoding=4, rate=22050, data=b"\x01\x02\x03", bits=None, samples=512) -> bytes:
    bits = bits if bits is not None else 8 * len(data)
    body = struct.pack(">3HHHHIHH", *entity, radio, encoding, 0, rate, bits, samples) + data
    return header(26, 12 + len(body), family=4) + body


def set_data(request=77, fixed=((10, 20),), variable=((1, 64, b"allunits"),)) -> bytes:
    body = struct.pack(">3H3HI", 1, 2, 3, 4, 5, 6, request) + b"\x00" * 4 + struct.pack(">II", len(fixed), len(variable))
    for did, value in fixed:
        body += struct.pack(">II", did, value)
    for did, bits, value in variable:
        padded = (bits + 63) // 64 * 8
        body += struct.pack(">II", did, bits) + value.ljust(padded, b"\x00")[:padded]
    return header(19, 12 + len(body), family=5) + body


def emission(emitter=(23, 1, 2), event=(23, 1, 8), systems=(((1234, 1, 1), ((1, 9.4e9, 70000.0, 4, ((23, 1, 1, 1, 1),)),)),)) -> bytes:
    """systems: ((name, function, number), beams); beam: (id, frequency, power, function, targets)."""
    body = struct.pack(">3H3HBBH", *emitter, *event, 0, len(systems), 0)
    for (name, function, number), beams in systems:
        body += struct.pack(">BBHHBB3f", 20, len(beams), 0, name, function, number, 0, 0, 0)
        for beam_id, freq, power, bfun, targets in beams:
            body += struct.pack(">BBH", 52, beam_id, 0) + struct.pack(">10f", freq, 0, power, 0, 0, 0, 0, 0, 0, 1)
            body += struct.pack(">BBBBI", bfun, len(targets), 0, 0, 0)
            for site, app, ent, em, bm in targets:
                body += struct.pack(">3HBB", site, app, ent, em, bm)
    return header(23, 12 + len(body), family=6) + body
