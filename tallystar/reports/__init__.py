"""Sales reports. Each aggregates to the report's grain before any join or window.

By convention, the `sales` parameter holds net sales priced in CRC, `facts` holds facts with
business keys and `total_crc_final`, and `lines` holds invoice lines joined to their headers.
"""
