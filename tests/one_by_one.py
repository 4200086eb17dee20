"""Sequential reference implementations of decoding and loading, used to verify the set-based jobs."""

import json
from collections import defaultdict

from ledgerloom.schemas import KINDS, ROW_KEY


def get_row_key(row: dict) -> tuple:
    return (
        row["kind"],
        row["txn_date"],
        row["category"] or "",
        row["envelope"] or "",
        row["amount"],
    )


def load_sequentially(
    ledgers: list[dict], requests: list[dict], rows: list[dict], link: str = "load_id"
) -> list[dict]:
    state = {get_row_key(row): row for row in ledgers}
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["seq"]):
        batches[row[link], row["kind"]].append(row)

    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request[link])
    ):
        source_file = request["source_file"]
        for kind in KINDS:
            batch = batches[request[link], kind]
            if any(
                None in (row["txn_date"], row["amount"]) or abs(row["amount"]) >= 10**10
                for row in batch
            ):
                continue
            for key in [
                key
                for key, row in state.items()
                if row["source_file"] == source_file and row["kind"] == kind
            ]:
                del state[key]
            for row in batch:
                key = get_row_key(row)
                loaded_at = (
                    state[key]["loaded_at"] if key in state else request["requested_at"]
                )
                state[key] = (
                    row
                    | dict(zip(ROW_KEY, key))
                    | {"source_file": source_file, "loaded_at": loaded_at}
                )
    return list(state.values())


def load_files_sequentially(
    ledgers: list[dict], files: list[dict], transactions: list[dict]
) -> list[dict]:
    requests = [file | {"requested_at": file["last_modified"]} for file in files]
    return load_sequentially(ledgers, requests, transactions, link="source_file")


def parse_word_dumps(objects: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the objects that parse as word dumps and the words extracted from them."""
    parsed_files, words = [], []
    for file in objects:
        try:
            pages = json.loads(file["content"].decode())["pages"]
        except (ValueError, KeyError):
            continue
        parsed_files.append(file)
        for page_number, page in enumerate(pages, 1):
            location = {"source_file": file["source_file"], "page": page_number}
            words += [
                word | location | {"word_seq": seq}
                for seq, word in enumerate(page["words"], 1)
            ]
    return parsed_files, words
