"""larder: a Spark-native food-delivery warehouse.

Raw exports of an order system, a bonus-points system and a courier API are
landed into a staging layer, shaped into a star schema and summarised into two
financial marts (daily restaurant settlement and monthly courier ledger).
Everything is expressed as DataFrame plans; only cursors and counts ever reach
the Spark driver.
"""

from larder.session import prepare

__all__ = ["prepare"]
