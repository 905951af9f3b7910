"""Trial runs of the jobs and streams, to see what they would do before they do it.

Every rehearsal takes a session and the folder of a warehouse or snapshot. It runs the real job on a trial
warehouse in scratch space, which copies no data and leaves the folder untouched, and returns what the job stored.
"""
