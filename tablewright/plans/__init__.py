"""End-to-end jobs composed from the functions and operators.

* ``property_cleaning`` - the property-sale cleaning job and its checks.
* ``property_load``     - typed loading of raw property-sale CSV lines.
* ``sales_analysis``    - the pizza-sales questions over order lines.
* ``workbook_load``     - typed loading of zipped order-line workbooks.
* ``feed``              - batch views over the till feed and its merge.
"""
