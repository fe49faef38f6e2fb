"""Simple, unoptimized AES-256-GCM and Ed25519 reference implementations for testing the library's cryptography."""

import hashlib
from functools import cache


def _xtime(byte):
    return (byte << 1 ^ (0x1B if byte & 0x80 else 0)) & 0xFF


def _build_s_box():
    powers = [1]
    while len(powers) < 255:
        powers.append(powers[-1] ^ _xtime(powers[-1]))
    inverses = {power: powers[-exponent] for exponent, power in enumerate(powers)}
    unreduced = [
        x ^ x << 1 ^ x << 2 ^ x << 3 ^ x << 4
        for x in (inverses.get(byte, 0) for byte in range(256))
    ]
    return [(x ^ x >> 8 ^ 0x63) & 0xFF for x in unreduced]


S_BOX = _build_s_box()


@cache
def _key_schedule(key):
    words = [list(key[i : i + 4]) for i in range(0, 32, 4)]
    round_constant = 1
    for i in range(8, 60):
        word = [S_BOX[byte] for byte in words[-1]] if i % 4 == 0 else words[-1]
        if i % 8 == 0:
            word, round_constant = [
                word[1] ^ round_constant,
                word[2],
                word[3],
                word[0],
            ], _xtime(round_constant)
        words.append([a ^ b for a, b in zip(words[-8], word)])
    return [sum(words[i : i + 4], []) for i in range(0, 60, 4)]


def _encrypt_block(key, block):
    round_keys = _key_schedule(key)
    state = [a ^ b for a, b in zip(block, round_keys[0])]
    for round_number in range(1, 15):
        state = [S_BOX[state[(i + 4 * (i % 4)) % 16]] for i in range(16)]
        if round_number < 14:
            columns = [state[i : i + 4] for i in range(0, 16, 4)]
            state = [
                _xtime(c[i] ^ c[i - 3]) ^ c[i - 3] ^ c[i - 2] ^ c[i - 1]
                for c in columns
                for i in range(4)
            ]
        state = [a ^ b for a, b in zip(state, round_keys[round_number])]
    return bytes(state)


def _apply_keystream(key, nonce, content):
    blocks = (
        _encrypt_block(key, nonce + (2 + n).to_bytes(4))
        for n in range(len(content) // 16 + 1)
    )
    return bytes(a ^ b for a, b in zip(content, b"".join(blocks)))


def _compute_auth_tag(key, nonce, ciphertext):
    hash_key = int.from_bytes(_encrypt_block(key, bytes(16)))
    ghash = 0
    padded = (
        ciphertext + bytes(-len(ciphertext) % 16) + (8 * len(ciphertext)).to_bytes(16)
    )
    for start in range(0, len(padded), 16):
        factor = ghash ^ int.from_bytes(padded[start : start + 16])
        shifted = hash_key
        ghash = 0
        for bit in range(127, -1, -1):
            ghash ^= shifted if factor >> bit & 1 else 0
            shifted = shifted >> 1 ^ (0xE1 << 120 if shifted & 1 else 0)
    return (
        ghash ^ int.from_bytes(_encrypt_block(key, nonce + (1).to_bytes(4)))
    ).to_bytes(16)


def gcm_encrypt(key, nonce, plaintext):
    ciphertext = _apply_keystream(key, nonce, plaintext)
    return ciphertext + _compute_auth_tag(key, nonce, ciphertext)


@cache
def gcm_decrypt(key, nonce, sealed):
    """Return the plaintext, or None if the authentication tag does not match."""
    return (
        _apply_keystream(key, nonce, sealed[:-16])
        if _compute_auth_tag(key, nonce, sealed[:-16]) == sealed[-16:]
        else None
    )


P = 2**255 - 19
L = 2**252 + 27742317777372353535851937790883648493
D = -121665 * pow(121666, -1, P)


def _point_add(first, second):
    (x1, y1, z1), (x2, y2, z2) = first, second
    zz = z1 * z2 % P
    cross_term = D * x1 * x2 * y1 * y2 % P
    minus = zz * zz - cross_term
    plus = zz * zz + cross_term
    return (
        zz * minus * (x1 * y2 + x2 * y1) % P,
        zz * plus * (y1 * y2 + x1 * x2) % P,
        minus * plus % P,
    )


def _scalar_multiply(scalar, point):
    result = (0, 1, 1)
    for bit in bin(scalar)[2:]:
        result = _point_add(result, result)
        result = _point_add(result, point) if bit == "1" else result
    return result


def _decode_point(encoded):
    sign, y = divmod(int.from_bytes(encoded, "little"), 2**255)
    x_squared = (y * y - 1) * pow(D * y * y + 1, -1, P) % P
    root = pow(x_squared, (P + 3) // 8, P)
    roots = [
        x for x in (root, root * pow(2, (P - 1) // 4, P) % P) if x * x % P == x_squared
    ]
    return (
        (roots[0] if roots[0] % 2 == sign else P - roots[0], y, 1)
        if roots and y < P
        else None
    )


def _encode_point(point):
    x, y = (coordinate * pow(point[2], -1, P) % P for coordinate in point[:2])
    return (y + (x % 2 << 255)).to_bytes(32, "little")


def _hash_to_scalar(content):
    return int.from_bytes(hashlib.sha512(content).digest(), "little") % L


BASE_POINT = _decode_point((4 * pow(5, -1, P) % P).to_bytes(32, "little"))


def ed25519_public_key(secret):
    return _encode_point(_scalar_multiply(_hash_to_scalar(secret), BASE_POINT))


def ed25519_sign(secret, message):
    nonce = _hash_to_scalar(secret + message)
    commitment = _encode_point(_scalar_multiply(nonce, BASE_POINT))
    response = nonce + _hash_to_scalar(
        commitment + ed25519_public_key(secret) + message
    ) * _hash_to_scalar(secret)
    return commitment + (response % L).to_bytes(32, "little")


def ed25519_verify(public_key, message, signature):
    commitment = _decode_point(signature[:32])
    response = int.from_bytes(signature[32:], "little")
    if len(signature) != 64 or commitment is None or response >= L:
        return False
    challenge = _hash_to_scalar(signature[:32] + public_key + message)
    return _encode_point(_scalar_multiply(response, BASE_POINT)) == _encode_point(
        _point_add(commitment, _scalar_multiply(challenge, _decode_point(public_key)))
    )
