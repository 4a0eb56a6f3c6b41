"""Input tables that a test can modify row by row before writing them."""


class EditableTables:
    """Mutable in-memory tables whose rows are selected by column equality filters."""

    def __init__(self, spark, store, tables):
        self.spark = spark
        self.store = store
        self.tables = tables

    def find(self, table, **filters):
        rows = [row for row in self.tables[table] if filters.items() <= row.items()]
        assert rows
        return rows

    def remove(self, table, **filters):
        for row in self.find(table, **filters):
            self.tables[table].remove(row)

    def repeat(self, table, **filters):
        self.tables[table] += self.find(table, **filters)

    def update(self, table, changes, **filters):
        for row in self.find(table, **filters):
            row.update(changes)

    def folder(self):
        return self.store(self.tables)
