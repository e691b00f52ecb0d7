"""Command line: the batch forecaster by default, the streaming forecaster on request.

    python -m sensorcast --data DIR --out DIR                 # batch
    python -m sensorcast --data DIR --out DIR --streaming \\
        --bootstrap-servers broker:9092                        # stream from topics
    python -m sensorcast --data DIR --out DIR --streaming --replay   # stream the logs in DIR
    python -m sensorcast --data DIR --out DIR --refresh 2025-03-11T06:00:00+00:00
    python -m sensorcast --data DIR --send-history --bootstrap-servers broker:9092

Batch writes the 5-minute model to OUT/models/forecast_5m and the forecast file to
OUT/forecast.txt, and the same forecast with node ids as a table to OUT/forecast (all overwritten).  Streaming loads that model once, creates the
output topic if missing (3 partitions) and publishes keyed JSON forecasts, keeping
offsets and state in OUT/checkpoints/forecast.

--refresh fits models on history and logs up to the given time, adds them to the versions in
OUT/models/store and prints how they compare with the current ones after it; --use VERSION puts
a version in use.  --send-history sends the wide tables to the topics speed and volume.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from sensorcast.operators.encode import send_history_to_kafka
from sensorcast.operators.model_store import ModelStore
from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.batch import run_batch_forecast, wide_forecaster
from sensorcast.plans.refresh import refresh_models, whole_series
from sensorcast.streaming.jobs import archived_inputs, publish_forecasts
from sensorcast.streaming.pipeline import StreamInputs, encoded_forecast_stream
from sensorcast.streaming.sinks import OUTPUT_TOPIC, ensure_topic, publish_kafka
from sensorcast.streaming.sources import subscribe
from sensorcast.tables import Tables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="sensorcast", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--data", required=True, help="folder with speed_wide, volume_wide, node_static (and logs)")
    p.add_argument("--out", help="output folder (shared storage on a cluster)")
    p.add_argument("--streaming", action="store_true", help="run the streaming forecaster instead of the batch job")
    p.add_argument("--bootstrap-servers", help="message broker for the speed/volume topics and the output topic")
    p.add_argument("--replay", action="store_true", help="stream the archived logs in --data instead of topics")
    p.add_argument("--keep-unpaired", type=int, help="seconds to wait for a reading's other measure (default: for ever)")
    p.add_argument("--refresh", type=dt.datetime.fromisoformat, metavar="TIME", help="fit new models on readings before this time and compare them")
    p.add_argument("--use", metavar="VERSION", help="put this version of the refreshed models in use")
    p.add_argument("--send-history", action="store_true", help="send the wide tables to the speed and volume topics")
    args = p.parse_args(argv)
    if not args.out and not args.send_history:
        p.error("--out is needed")
    if args.send_history and not args.bootstrap_servers:
        p.error("--send-history needs --bootstrap-servers")

    spark = SparkSession.builder.appName("sensorcast").getOrCreate()
    t = Tables.under(args.data)
    if args.send_history:
        send_history_to_kafka(spark, {"speed": t.speed_wide, "volume": t.volume_wide}, args.bootstrap_servers)
        return
    out = args.out.rstrip("/")
    store = ModelStore(spark, f"{out}/models/store")
    if args.use:
        store.use(args.use)
        return
    if args.refresh:
        if not store.exists():
            store.use(store.add(wide_forecaster(spark, t.speed_wide, t.volume_wide, t.node_static).models()))
        version, comparison = refresh_models(whole_series(spark, t), store, int(args.refresh.timestamp()))
        comparison.orderBy("horizon").show()
        print(f"new models: {version}")
        return
    model_path = f"{out}/models/forecast_5m"
    if not args.streaming:
        run_batch_forecast(spark, t.speed_wide, t.volume_wide, t.node_static, model_path, f"{out}/forecast.txt", f"{out}/forecast")
        return
    model = RidgeModel.load(spark, model_path)
    checkpoint = f"{out}/checkpoints/forecast"
    if args.replay:
        inputs = archived_inputs(spark, t, f"{out}/end_marks")
        publish_forecasts(spark, inputs, model, f"{out}/topics/{OUTPUT_TOPIC}", checkpoint, args.keep_unpaired)
        return
    if not args.bootstrap_servers:
        p.error("--streaming needs --bootstrap-servers or --replay")
    inputs = StreamInputs(
        subscribe(spark, args.bootstrap_servers, "speed"),
        subscribe(spark, args.bootstrap_servers, "volume"),
        t.node_static,
    )
    ensure_topic(args.bootstrap_servers, OUTPUT_TOPIC, partitions=3)
    query = publish_kafka(encoded_forecast_stream(spark, inputs, model, keep_unpaired=args.keep_unpaired), args.bootstrap_servers, checkpoint)
    query.awaitTermination()


if __name__ == "__main__":
    main()
