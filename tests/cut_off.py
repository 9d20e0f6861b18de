"""Fault injection for simulating a crash between two writes."""

from playmart.storage.warehouse import Warehouse


class CrashingWarehouse(Warehouse):
    """A warehouse that raises ``ConnectionError`` after completing a given number of writes."""

    def __init__(self, warehouse, writes):
        super().__init__(warehouse.spark, warehouse.database)
        self._writes_left = writes

    def _counted(self, result):
        self._writes_left -= 1
        if not self._writes_left:
            raise ConnectionError("the run was cut off")
        return result

    def append(self, *args, **options):
        return self._counted(super().append(*args, **options))

    def replace(self, *args, **options):
        return self._counted(super().replace(*args, **options))

    def overwrite_partitions(self, *args):
        return self._counted(super().overwrite_partitions(*args))
