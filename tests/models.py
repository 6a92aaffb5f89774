"""Stand-ins that run inside tasks. The models' replies and errors are made up."""

import json
import os
import sys
import time
import uuid
from pathlib import Path

from pyspark import cloudpickle

from answermill.chat.model import ChatModel, TransientModelError

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_scripted_document(*steps: str) -> str:
    """A document that tells the model what to do on each call: "busy", "refuse", "crash", or a reply to give."""
    return json.dumps({"steps": steps})


class ScriptedModel(ChatModel):
    """Follows each document's steps, and notes every call in a folder where the test can see it."""

    def __init__(self, folder: Path, seconds: float = 0):
        self.folder = folder / "calls"
        self.seconds = seconds
        self.folder.mkdir()

    def complete(self, request):
        started = time.time()
        time.sleep(self.seconds)
        note = {
            "key": request.object_key,
            "messages": request.messages,
            "temperature": request.temperature,
        }
        (self.folder / f"{uuid.uuid4()}.json").write_text(
            json.dumps(note | {"from": started, "to": time.time()})
        )

        steps = json.loads(request.messages[-1]["content"])["steps"]
        step = steps[min(request.call_no, len(steps)) - 1]
        if step == "busy":
            raise TransientModelError("busy")
        if step == "refuse":
            raise PermissionError("refused")
        if step == "crash":
            self._end_the_worker_once()
            return "[1]"
        return step

    def calls(self) -> list[dict]:
        return [json.loads(path.read_text()) for path in self.folder.glob("*.json")]

    def _end_the_worker_once(self):
        if not (self.folder / "crashed").exists():
            (self.folder / "crashed").touch()
            os._exit(1)


class UppercaseModel(ChatModel):
    """Returns a keyed document with its answer in capitals, and fails on one that has none."""

    def complete(self, request):
        record = json.loads(request.messages[-1]["content"])
        return json.dumps(record | {"answer_body": record["answer_body"].upper()})
