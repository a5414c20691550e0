"""Jobs that incrementally update stored results from streams or numbered deliveries.

Rows can arrive duplicated, out of order and days late, and a late sample changes the delta of the
next sample. A watermark would have to drop such rows. These jobs instead update their stored
output, so that it always equals the batch result over all data received so far.
"""
