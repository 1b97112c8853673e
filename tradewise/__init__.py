"""Trade analytics on Spark.

Reports over a trading ERP's invoices, credit notes, parties, products and
warehouse stock, each written as a lazy DataFrame transformation so that
Catalyst and adaptive execution plan it for the cluster it runs on.

    from tradewise import TradeTables
    from tradewise.plans import receivables
    tables = TradeTables.load(spark, "/data/erp")
    receivables.receivables_by_customer(tables, category="Rice").show()
"""

from tradewise.schema import TABLE_SCHEMAS, TradeTables

__all__ = ["TABLE_SCHEMAS", "TradeTables"]
