"""Jobs that write data: cutoffs, staging, purges, archives, backups and source database access.

Jobs that delete or merge rows write nothing unless called with ``confirm=True``. Otherwise they
return the same statistics as a preview.
"""
