"""Receiver test doubles that simulate network failures and content rejection in delivery tests."""

import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle

from roadpace.sources.receivers import Receiver, ContentRejectedError, RetryableError

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FlakyReceiver:
    """Wrap a receiver to simulate an unreliable network.

    One in every `period` attempts fails. Failures alternate between a lost acknowledgement (the
    request is delivered) and a lost request (it is not).
    """

    receiver: Receiver
    period: int = 3
    _attempts: int = field(default=0, init=False)

    def send(self, body: bytes) -> None:
        cycle, step = divmod(self._attempts, self.period)
        self._attempts += 1
        if step or cycle % 2 == 0:
            self.receiver.send(body)
        if step == 0:
            raise RetryableError("rehearsed network failure")


@dataclass
class RejectingReceiver:
    """Reject requests that contain the `unwanted` bytes and forward the rest to the wrapped receiver."""

    receiver: Receiver
    unwanted: bytes

    def send(self, body: bytes) -> None:
        if self.unwanted in body:
            raise ContentRejectedError(f"cannot take {self.unwanted.decode()}")
        self.receiver.send(body)
